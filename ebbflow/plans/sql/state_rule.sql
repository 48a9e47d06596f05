-- The lifecycle rule as a truth table. rolling_lines is 2 for two or more.
SELECT *
FROM (VALUES
    (false, 0, false, 'error'),     (true, 0, false, 'churned'),
    (false, 0, true,  'new'),       (true, 0, true,  'recovered'),
    (false, 1, false, 'inactive'),  (true, 1, false, 'inactive'),
    (false, 1, true,  'recurring'), (true, 1, true,  'recurring'),
    (false, 2, false, 'recurring'), (true, 2, false, 'recurring'),
    (false, 2, true,  'recurring'), (true, 2, true,  'recurring')
) AS cases (has_history, rolling_lines, buys_now, state)
