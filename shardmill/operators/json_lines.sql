-- Every line, trimmed, and as `document` if it is one strict JSON value without repeated keys.
WITH trimmed AS (
    SELECT *, regexp_replace(raw_line, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS line_text
    FROM snapshot_lines
),
parsed AS (
    -- DuckDB also takes trailing commas, NaN and Infinity, which are looked for outside the strings.
    SELECT
        *,
        CASE
            WHEN json_valid(line_text)
                AND NOT regexp_matches(regexp_replace(line_text, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[]}]|nan|inf')
            THEN line_text
        END AS candidate
    FROM trimmed
),
repeating AS (
    SELECT line_id FROM parsed, json_tree(candidate) AS node GROUP BY line_id, node.parent, node.key HAVING count(*) > 1
)
SELECT * EXCLUDE (candidate), CASE WHEN line_id NOT IN (FROM repeating) THEN candidate END AS document FROM parsed
