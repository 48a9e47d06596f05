-- CRM interactions per journey and channel by whether, or why not, they meet an eligible line.
-- uses: eligible_lines
WITH outcomes AS (
    SELECT journey, channel, CASE
        WHEN tax_id IS NULL OR line_id IS NULL THEN 'no_key'
        WHEN EXISTS (FROM eligible_lines WHERE customer_cpf = tax_id AND order_line_id = line_id) THEN 'matched'
        WHEN EXISTS (FROM order_lines WHERE customer_cpf = tax_id AND order_line_id = line_id) THEN 'filtered'
        WHEN EXISTS (FROM order_lines WHERE order_line_id = line_id) THEN 'other_customer'
        ELSE 'unknown_line'
    END AS outcome
    FROM (SELECT journey, channel, customer_cpf AS tax_id, order_line_id AS line_id FROM crm_interactions)
)
SELECT *, count(*) AS interactions, count(*) / sum(count(*)) OVER (PARTITION BY journey, channel) AS share
FROM outcomes
GROUP BY journey, channel, outcome
