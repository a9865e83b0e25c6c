SELECT batch, min(report_id) AS first_report_id, count(*) AS rows_read, count(*) FILTER ($is_complete) AS records
FROM (SELECT *, (row_number() OVER (ORDER BY report_id) + 19) // 20 AS batch FROM congestion_reports)
GROUP BY batch
