SELECT window_start, bucket, street, $decision_line AS line FROM ($event_decisions)
