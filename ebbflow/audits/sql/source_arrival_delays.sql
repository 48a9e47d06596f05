-- Per source and business month: percentiles of the days until a row came, and the rows over three days past its end.
WITH dated AS (
    SELECT 'order_lines' AS source, order_date AS day, loaded_at::DATE AS arrival FROM order_lines
    UNION ALL SELECT 'order_headers', created_at::DATE, loaded_at::DATE FROM order_headers
    UNION ALL SELECT 'web_sessions', event_date, loaded_at::DATE FROM web_sessions
), ranked AS (
    SELECT
        source, date_trunc('month', day)::DATE AS business_month, arrival - day AS days,
        arrival > last_day(day) + 3 AS late,
        100 * row_number() OVER (own ORDER BY arrival - day) // count(*) OVER own AS reached
    FROM dated
    WHERE day IS NOT NULL
    WINDOW own AS (PARTITION BY source, last_day(day))
)
SELECT
    source, business_month, count(*) AS row_count, min(days) FILTER (reached >= 50) AS p50_days,
    min(days) FILTER (reached >= 95) AS p95_days, min(days) FILTER (reached >= 99) AS p99_days,
    max(days) AS max_days, count(*) FILTER (late) AS late_rows, late_rows / row_count AS late_share
FROM ranked
GROUP BY source, business_month
