-- Every enriched row once for each month whose slice holds it, with that month's five labels.
-- uses: customer_orders, customer_labels
SELECT
    * EXCLUDE (labels, order_week, order_date, customer_id),
    labels['overall:'] AS lifecycle_overall,
    labels['brand:' || brand] AS lifecycle_brand,
    labels['payment:' || payment_method] AS lifecycle_payment,
    labels['product:' || product_type] AS lifecycle_product,
    labels['modality:' || fulfillment_modality] AS lifecycle_modality
FROM customer_orders
JOIN customer_labels USING (customer_cpf)
WHERE date_diff('month', order_month, analysis_month) BETWEEN 0 AND 24
