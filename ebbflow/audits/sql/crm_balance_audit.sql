-- The treated and control groups of each campaign, compared in size and in their purchases of the 90 days before.
-- uses: sales
WITH sends AS (
    SELECT DISTINCT customer_cpf, journey, is_randomized, sent_at::DATE AS day, interaction_group = 'treated' AS sent
    FROM crm_sends
    WHERE interaction_group IN ('treated', 'control') AND customer_cpf IS NOT NULL AND journey IS NOT NULL
        AND is_randomized IS NOT NULL AND sent_at IS NOT NULL
), known AS (
    SELECT *, EXISTS (
        SELECT 1 FROM sales WHERE sales.customer_cpf = sends.customer_cpf AND day - order_date BETWEEN 1 AND 90
    )::INT AS recent
    FROM sends
), campaigns AS (
    SELECT
        date_trunc('quarter', day)::DATE AS campaign_quarter, journey, is_randomized,
        count(*) FILTER (sent) AS treated, count(*) FILTER (NOT sent) AS control,
        avg(recent) FILTER (sent) AS treated_recent_share, avg(recent) FILTER (NOT sent) AS control_recent_share,
        var_pop(recent) AS spread
    FROM known
    GROUP BY ALL
)
SELECT
    * EXCLUDE (spread),
    (treated - control) / sqrt(treated + control) AS split_z,
    (treated_recent_share - control_recent_share)
        / nullif(sqrt(spread / nullif(treated, 0) + spread / nullif(control, 0)), 0) AS recency_z
FROM campaigns
