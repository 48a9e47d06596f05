-- Customers with several genders or birthdates, and the best-supported value of each.
-- uses: eligible_lines
WITH supported AS (
    SELECT
        *,
        count(customer_gender) OVER (PARTITION BY customer_cpf, customer_gender) AS gender_rows,
        count(customer_birthdate) OVER (PARTITION BY customer_cpf, customer_birthdate) AS birthdate_rows
    FROM eligible_lines
)
SELECT
    customer_cpf, count(DISTINCT customer_gender) AS gender_values,
    count(DISTINCT customer_birthdate) AS birthdate_values,
    first(customer_gender ORDER BY gender_rows DESC, order_date DESC, customer_gender DESC) AS gender,
    first(customer_birthdate ORDER BY birthdate_rows DESC, order_date DESC, customer_birthdate DESC) AS birthdate
FROM supported
GROUP BY customer_cpf
HAVING greatest(gender_values, birthdate_values) > 1
