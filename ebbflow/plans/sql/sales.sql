-- Eligible lines with their reporting attributes.
-- uses: eligible_lines
SELECT
    *,
    date_trunc('month', order_date)::DATE AS order_month,
    date_trunc('week', order_date)::DATE AS order_week,
    coalesce(revenue_amount, 0) AS amount,
    CASE
        WHEN lower(payment_method) IN ('credit_card', 'store_wallet') THEN upper(payment_method)
        ELSE if(lower(payment_method) = 'health_plan', health_plan_name, 'error')
    END AS payment_detail,
    coalesce(
        [upper(word) FOR word IN ['supplement', 'device', 'service'] IF contains(lower(product_category), word)][1],
        'OTHER'
    ) AS product_type,
    if(fulfillment_type ILIKE '%delivery%' OR cluster_name ILIKE '%home%', 'HOME_DELIVERY', 'IN_STORE_PICKUP')
        AS fulfillment_modality,
    -- The bracket labels, picked by how many of the brackets' youngest ages the buyer has reached.
    ['error', '00–04', '05–09', '10–16', '17–21', '22–28', '29–35', '36–45', '46–59', '60–89', '90+'][
        1 + len([
            age FOR age IN [0, 5, 10, 17, 22, 29, 36, 46, 60, 90] IF year(customer_birthdate) + age <= year(order_date)
        ])
    ] AS age_bracket
FROM eligible_lines
