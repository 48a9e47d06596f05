-- The enriched table: prepared lines with their latest order, once per CRM interaction.
-- uses: order_lines_prepared, latest_order_per_line
SELECT
    line.*, channel_group, campaign_non_direct, coalesce(order_origin, 'IN_STORE') AS order_origin,
    journey AS crm_journey, channel AS crm_channel, interaction_group AS crm_interaction_group
FROM order_lines_prepared AS line
LEFT JOIN crm_interactions USING (customer_cpf, order_line_id)
LEFT JOIN latest_order_per_line ON line.order_line_id = product_order_id
