-- Orders with all that can be reached from them through shared lines.
WITH RECURSIVE
holdings AS (
    SELECT DISTINCT order_id, unnest(string_split(ids, ';')) AS line_id
    FROM (SELECT order_id, unnest([fulfilled_product_ids, ordered_product_ids]) AS ids FROM order_headers)
),
reached (order_id, other_id) AS (
    SELECT order_id, order_id FROM order_headers
    UNION
    SELECT reached.order_id, theirs.order_id
    FROM reached
    JOIN holdings AS own ON own.order_id = other_id AND own.line_id != ''
    JOIN holdings AS theirs ON theirs.line_id = own.line_id
)
SELECT
    reached.order_id, min(other_id) AS chain_id, count(DISTINCT other_id) AS chain_size,
    first(other_id ORDER BY created_at DESC NULLS LAST, other_id DESC) AS last_order_id
FROM reached
JOIN order_headers ON order_headers.order_id = other_id
GROUP BY reached.order_id
HAVING chain_size > 1
