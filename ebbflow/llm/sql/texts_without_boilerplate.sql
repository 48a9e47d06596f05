-- Every line with the share of its source's pages that hold it, and the texts joined from the lines that stay.
WITH
split AS (SELECT doc_id, source, string_split(text, chr(10)) AS lines FROM documents),
lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (SELECT doc_id, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split)
),
totals AS (SELECT source, count(*) AS total FROM documents GROUP BY source),
counted AS (SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, content) AS pages FROM lines),
judged AS (
    SELECT doc_id, line, place, content != '' AND pages >= 3 AND 100 * pages > total AS dropped
    FROM counted c JOIN totals t ON c.source IS NOT DISTINCT FROM t.source
),
cleaned AS (
    SELECT
        doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') AS text,
        count(*) FILTER (dropped) AS dropped
    FROM judged
    GROUP BY doc_id
)
SELECT doc_id, source, cleaned.text, coalesce(dropped, 0)::INT AS lines_dropped
FROM documents LEFT JOIN cleaned USING (doc_id)
