-- The reported consumer sales to known buyers.
SELECT *
FROM order_lines
WHERE year(order_date) >= 2022
  AND market_segment IN ('B2C', 'PREMIUM')
  AND NOT is_excluded
  AND customer_cpf NOT IN ('-2', '-1', '0')
