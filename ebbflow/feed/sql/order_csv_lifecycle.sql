-- Customers and window revenue per month and state, with the feed in the place of the order lines.
-- uses: order_csv_ingest
WITH order_lines AS (SELECT *, NULL::VARCHAR AS cluster_name FROM order_csv_ingest WHERE reject_reason IS NULL)
SELECT * EXCLUDE (month_revenue)
FROM (${lifecycle_true_revenue})
