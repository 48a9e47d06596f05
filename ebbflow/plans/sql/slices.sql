-- Every sale once for each analysis month whose slice holds it, with its age in months.
-- uses: sales, analysis_months
SELECT *, date_diff('month', order_month, analysis_month) AS age
FROM sales
JOIN analysis_months ON analysis_month BETWEEN order_month AND order_month + INTERVAL 24 MONTH
