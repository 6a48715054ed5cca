-- uses: parse_typed_records
WITH texts AS (
    SELECT
        snapshot_date,
        COLUMNS(parse_typed_records.* EXCLUDE (
            line_id, company_number, nationality, natures_of_control, anti_money_laundering_supervisory_bodies
        ))::VARCHAR
    FROM parse_typed_records JOIN snapshot_lines USING (line_id)
),
cells AS (
    SELECT
        *,
        CASE
            WHEN column_name = 'ceased' THEN 'false'
            WHEN column_name IN ('birth_month', 'birth_year') THEN '0'
            WHEN regexp_matches(column_name, '_(on|date)$') THEN '1970-01-01'
            ELSE 'No data provided'
        END AS default_text
    FROM texts UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (snapshot_date))))
)
SELECT
    snapshot_date, column_name,
    count(*) AS row_count,
    count(*) FILTER (text IS NULL) AS defaulted_count,
    count(*) FILTER (text = default_text) AS lookalike_count,
    count(*) FILTER (text = '') AS empty_count,
    defaulted_count / row_count AS defaulted_share
FROM cells
GROUP BY snapshot_date, column_name
