-- The text of a metrics row.
concat_ws(chr(10),
    format('📊 METRICS | Bucket-{} | Window={} → {}', bucket, timezone('UTC', window_start),
        timezone('UTC', window_end)),
    format('   {:<19}: {}', 'Events Processed', events),
    format('   {:<19}: {}', 'Unique Roads', unique_roads),
    format('   {:<19}: {:.2f} events/sec', 'Throughput', throughput))
