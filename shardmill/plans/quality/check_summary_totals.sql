-- uses: json_lines
WITH marked AS (
    SELECT
        *,
        CASE
            WHEN (document ->> '$.data.kind') = 'summary'
                AND json_type(document, '$.data.record_count') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(document ->> '$.data.record_count' AS BIGINT)
        END AS declared
    FROM json_lines
),
totals AS (
    SELECT
        feed_id, snapshot_date,
        arg_max(declared, line_id) AS declared_count,
        count(*) FILTER (line_text != '' AND declared IS NULL) AS found_count,
        count(DISTINCT shard) AS shard_count
    FROM marked
    GROUP BY ALL
)
SELECT
    *,
    CASE sign(found_count::HUGEINT - declared_count)
        WHEN -1 THEN 'short' WHEN 0 THEN 'match' WHEN 1 THEN 'over' ELSE 'no_summary'
    END AS verdict
FROM totals
