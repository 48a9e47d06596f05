-- Every line of the feed with its outcome and, if accepted, its unquoted fields.
WITH split AS (
    SELECT *, [
        nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] AS texts
    FROM order_csv_lines
),
judged AS (
    SELECT *, CASE
        WHEN line_text IN ('', concat_ws(',',
            'order_line_id,order_id,order_date,customer_id,customer_cpf,customer_gender,customer_birthdate,brand_name',
            'region_name,store_name,product_category,payment_method,health_plan_name,fulfillment_type,booking_channel',
            'channel_group,campaign_non_direct,revenue_amount,quantity,market_segment,is_excluded,order_status'
        )) THEN 'skipped'
        WHEN NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){22}') THEN 'shape'
        WHEN strftime(try_cast(texts[3] AS DATE), '%Y-%m-%d') IS DISTINCT FROM texts[3]
          OR strftime(try_cast(texts[7] AS DATE), '%Y-%m-%d') IS DISTINCT FROM texts[7]
          OR NOT regexp_full_match(texts[3], '\d{4}-.*') OR texts[3] LIKE '0000%'
          OR NOT regexp_full_match(texts[7], '\d{4}-.*') OR texts[7] LIKE '0000%'
          OR NOT regexp_full_match(texts[18], '-?\d{1,16}(\.\d\d?)?')
          OR NOT regexp_full_match(texts[19], '-?\d{1,18}')
          OR lower(texts[21]) NOT IN ('true', 'false') THEN 'value'
        ELSE 'accepted'
    END AS outcome
    FROM split
)
SELECT record_id, file_name, outcome, if(outcome = 'accepted', texts, NULL) AS fields
FROM judged
