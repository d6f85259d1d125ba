-- Histogram-quantile p95 per span name for server spans and 5-minute window.
WITH s AS (SELECT DISTINCT ON (span_id) * FROM spans ORDER BY span_id),
w AS (SELECT *, span_name AS k, to_timestamp(floor(epoch(ts) / 300) * 300) AS window_start FROM s WHERE span_kind = 'SPAN_KIND_SERVER'),
c AS (
    SELECT window_start, k, count(*) AS n,
           count(*) FILTER (WHERE duration_ms <= 5) AS c1, count(*) FILTER (WHERE duration_ms <= 10) AS c2,
           count(*) FILTER (WHERE duration_ms <= 25) AS c3, count(*) FILTER (WHERE duration_ms <= 50) AS c4,
           count(*) FILTER (WHERE duration_ms <= 100) AS c5, count(*) FILTER (WHERE duration_ms <= 250) AS c6
    FROM w GROUP BY 1, 2
),
q AS (SELECT *, 0.95 * n AS r FROM c)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, k AS span_name,
       CASE WHEN c1 >= r THEN 5.0 * r / c1
            WHEN c2 >= r THEN 5 + 5.0 * (r - c1) / (c2 - c1)
            WHEN c3 >= r THEN 10 + 15.0 * (r - c2) / (c3 - c2)
            WHEN c4 >= r THEN 25 + 25.0 * (r - c3) / (c4 - c3)
            WHEN c5 >= r THEN 50 + 50.0 * (r - c4) / (c5 - c4)
            WHEN c6 >= r THEN 100 + 150.0 * (r - c5) / (c6 - c5)
            ELSE 250.0 END AS p95_ms
FROM q
