-- Distinct error spans per second by service and 5-minute window.
WITH s AS (SELECT DISTINCT ON (span_id) * FROM spans ORDER BY span_id),
w AS (SELECT *, to_timestamp(floor(epoch(ts) / 300) * 300) AS window_start FROM s WHERE status_code = 'STATUS_CODE_ERROR')
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, service_name, count(*) / 300.0 AS error_rate
FROM w GROUP BY 1, 2, 3
