-- Repeat rates of each journey's treated and control customers in the 90 days after their anchor.
-- uses: eligible_lines
WITH members AS (
    SELECT journey, customer_cpf, min(order_date) AS anchor, min(interaction_group) AS arm
    FROM crm_interactions
    JOIN eligible_lines USING (customer_cpf, order_line_id)
    WHERE journey IS NOT NULL AND interaction_group IN ('treated', 'control')
    GROUP BY journey, customer_cpf
    HAVING count(DISTINCT interaction_group) = 1 AND anchor <= DATE '2025-10-02'
),
responses AS (
    SELECT journey, arm, EXISTS (
        SELECT 1 FROM eligible_lines AS later
        WHERE later.customer_cpf = members.customer_cpf AND later.order_date - anchor BETWEEN 1 AND 90
    )::INT AS repeated
    FROM members
)
SELECT
    journey, count(*) FILTER (arm = 'treated') AS treated_customers,
    count(*) FILTER (arm = 'control') AS control_customers, avg(repeated) FILTER (arm = 'treated') AS treated_rate,
    avg(repeated) FILTER (arm = 'control') AS control_rate, treated_rate - control_rate AS lift
FROM responses
GROUP BY journey
