-- Distinct purchases with their buyer's labels in the month of the purchase.
-- uses: sales, customer_labels
SELECT DISTINCT
    customer_cpf, order_line_id, order_date, brand_name, payment_method, product_type, fulfillment_modality,
    labels['overall:'] AS lifecycle_overall,
    labels['brand:' || brand_name] AS lifecycle_brand,
    labels['payment:' || payment_method] AS lifecycle_payment,
    labels['product:' || product_type] AS lifecycle_product,
    labels['modality:' || fulfillment_modality] AS lifecycle_modality
FROM sales
JOIN customer_labels USING (customer_cpf)
WHERE analysis_month = order_month
