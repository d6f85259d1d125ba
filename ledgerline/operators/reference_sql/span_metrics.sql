-- Calls and cumulative duration buckets per 5-minute window and span attributes, each span once.
WITH s AS (SELECT DISTINCT ON (span_id) * FROM spans ORDER BY span_id),
w AS (SELECT *, to_timestamp(floor(epoch(ts) / 300) * 300) AS window_start FROM s)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, service_name, span_name, span_kind, status_code,
       count(*) AS calls,
       [count(*) FILTER (WHERE duration_ms <= 5), count(*) FILTER (WHERE duration_ms <= 10),
        count(*) FILTER (WHERE duration_ms <= 25), count(*) FILTER (WHERE duration_ms <= 50),
        count(*) FILTER (WHERE duration_ms <= 100), count(*) FILTER (WHERE duration_ms <= 250)] AS bucket_counts
FROM w GROUP BY 1, 2, 3, 4, 5, 6
