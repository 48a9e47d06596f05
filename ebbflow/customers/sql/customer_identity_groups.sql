-- Every tax id with all that can be reached from it through shared accounts.
-- uses: eligible_lines
WITH RECURSIVE
uses AS (SELECT DISTINCT customer_cpf, customer_id FROM eligible_lines),
reached (customer_cpf, relative) AS (
    SELECT customer_cpf, customer_cpf FROM uses
    UNION
    SELECT reached.customer_cpf, theirs.customer_cpf
    FROM reached
    JOIN uses AS own ON own.customer_cpf = reached.relative
    JOIN uses AS theirs ON theirs.customer_id = own.customer_id
)
SELECT
    reached.customer_cpf, min(reached.relative) AS group_id, count(DISTINCT reached.relative) AS group_size,
    count(DISTINCT customer_id) AS accounts
FROM reached
JOIN uses ON uses.customer_cpf = reached.relative
GROUP BY ALL
