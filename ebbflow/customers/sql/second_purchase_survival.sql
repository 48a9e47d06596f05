-- The Kaplan-Meier curve of the months until a second purchase, per first brand.
-- uses: sales
WITH customers AS (
    SELECT first(brand_name ORDER BY order_date, brand_name NULLS LAST) AS first_brand,
        list_sort(list_distinct(list(order_date))) AS days
    FROM sales
    WHERE year(order_date) <= 2025
    GROUP BY customer_cpf
),
durations AS (
    SELECT
        first_brand, date_diff('month', days[1], coalesce(days[2], DATE '2025-12-01'))::INT AS months,
        count(days[2]) AS repeats, count(*) - count(days[2]) AS censored
    FROM customers
    GROUP BY ALL
),
risks AS (
    SELECT
        first_brand, months,
        sum(repeats + censored) OVER (PARTITION BY first_brand ORDER BY months DESC)::BIGINT AS at_risk,
        repeats, censored
    FROM durations
)
SELECT *, product(1 - repeats / at_risk) OVER (PARTITION BY first_brand ORDER BY months) AS survival
FROM risks
