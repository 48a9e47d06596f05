-- Sets of categories grown one at a time within each basket, for as long as they stay frequent.
-- uses: eligible_lines, latest_order_per_line
WITH RECURSIVE
contents AS (
    SELECT DISTINCT order_id, product_category AS category
    FROM eligible_lines JOIN latest_order_per_line ON order_line_id = product_order_id
    WHERE product_category IS NOT NULL
),
whole AS (SELECT count(DISTINCT order_id) AS total FROM contents),
held(order_id, items) AS (
    SELECT order_id, [category] FROM contents
    UNION ALL
    SELECT order_id, list_append(items, category) AS grown
    FROM held JOIN contents USING (order_id), whole
    WHERE category > items[-1]
    QUALIFY count(*) OVER (PARTITION BY grown) >= greatest(5, total / 1000)
),
sets AS (SELECT items, count(*) AS baskets FROM held GROUP BY items),
rules AS (
    SELECT list_filter(items, lambda item: item != consequent) AS antecedent, consequent, baskets
    FROM (SELECT *, unnest(items) AS consequent FROM sets WHERE len(items) > 1)
)
SELECT
    rules.*, rules.baskets / total AS support, rules.baskets / given.baskets AS confidence,
    confidence / (alone.baskets / total) AS lift
FROM rules
JOIN sets AS given ON given.items = antecedent
JOIN sets AS alone ON alone.items = [consequent]
CROSS JOIN whole
