-- uses: json_lines, line_dates
WITH RECURSIVE fields (line_id, snapshot_date, path, value) AS (
    SELECT line_id, snapshot_date, NULL::VARCHAR, document::JSON FROM json_lines
    UNION ALL
    SELECT line_id, snapshot_date, concat_ws('.', fields.path, child.key), child.value
    FROM fields, json_each(fields.value) AS child
    WHERE json_type(fields.value) = 'OBJECT'
),
counts AS (
    SELECT
        snapshot_date, path,
        CASE json_type(value)
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
            WHEN 'OBJECT' THEN 'object' ELSE 'number'
        END AS json_type,
        count(DISTINCT line_id) AS lines
    FROM fields
    WHERE path IS NOT NULL AND json_type(value) != 'NULL'
    GROUP BY ALL
),
compared AS (
    SELECT
        line_dates.snapshot_date, path, json_type,
        max(if(counts.snapshot_date = line_dates.snapshot_date, lines, 0)) AS line_count,
        max((counts.snapshot_date = previous_date)::INTEGER * lines) AS previous_count
    FROM line_dates JOIN counts ON counts.snapshot_date IN (line_dates.snapshot_date, previous_date)
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN previous_count IS NULL THEN 'baseline'
        WHEN previous_count = 0 THEN 'appeared'
        WHEN line_count = 0 THEN 'vanished'
        ELSE 'kept'
    END AS change
FROM compared
