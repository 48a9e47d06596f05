-- The classification table's last two months.
-- uses: customer_classification
SELECT * FROM customer_classification WHERE analysis_month >= DATE '2025-11-01'
