-- Eligible lines with the interactions that were loaded within 30 days of them.
-- uses: eligible_lines
SELECT
    customer_cpf, order_line_id, order_date, revenue_amount, line.loaded_at AS line_loaded_at, journey, channel,
    interaction_group, crm.loaded_at AS crm_loaded_at
FROM eligible_lines AS line
JOIN crm_interactions AS crm USING (customer_cpf, order_line_id)
WHERE crm.loaded_at BETWEEN line.loaded_at - INTERVAL 30 DAY AND line.loaded_at + INTERVAL 30 DAY
