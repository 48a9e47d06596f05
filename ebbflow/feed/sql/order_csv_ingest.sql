-- The feed's records as typed rows, or the reason for rejecting them.
-- uses: feed_lines
SELECT
    record_id, nullif(outcome, 'accepted') AS reject_reason,
    fields[1] AS order_line_id, fields[2] AS order_id, fields[3]::DATE AS order_date, fields[4] AS customer_id,
    fields[5] AS customer_cpf, fields[6] AS customer_gender, fields[7]::DATE AS customer_birthdate,
    fields[8] AS brand_name, fields[9] AS region_name, fields[10] AS store_name, fields[11] AS product_category,
    fields[12] AS payment_method, fields[13] AS health_plan_name, fields[14] AS fulfillment_type,
    fields[15] AS booking_channel, fields[16] AS channel_group, fields[17] AS campaign_non_direct,
    fields[18]::DECIMAL(18, 2) AS revenue_amount, fields[19]::BIGINT AS quantity, fields[20] AS market_segment,
    fields[21]::BOOLEAN AS is_excluded, fields[22] AS order_status
FROM feed_lines
WHERE outcome != 'skipped'
