-- The lines of every file by outcome, with the revenue and dates of the accepted ones.
-- uses: order_csv_ingest
SELECT
    file_name, count(*) FILTER (outcome = 'skipped') AS skipped_lines,
    count(*) FILTER (outcome = 'accepted') AS accepted_lines, count(*) FILTER (outcome = 'shape') AS shape_rejects,
    count(*) FILTER (outcome = 'value') AS value_rejects, coalesce(sum(revenue_amount), 0) AS revenue,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM feed_lines
LEFT JOIN order_csv_ingest USING (record_id)
GROUP BY file_name
