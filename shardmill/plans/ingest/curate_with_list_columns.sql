-- uses: curated_lines, parse_typed_records
SELECT
    curated_lines.*,
    coalesce(nationality, 'No data provided') AS nationality,
    CASE WHEN natures_of_control IS NULL THEN 'No data provided'
        ELSE coalesce(array_to_string(natures_of_control, ';'), '')
    END AS natures_of_control,
    CASE WHEN anti_money_laundering_supervisory_bodies IS NULL THEN 'No data provided'
        ELSE coalesce(array_to_string(anti_money_laundering_supervisory_bodies, ';'), '')
    END AS anti_money_laundering_supervisory_bodies
FROM curated_lines JOIN parse_typed_records USING (line_id)
