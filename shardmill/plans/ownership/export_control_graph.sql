-- uses: latest_entries
WITH controls AS (
    SELECT
        *,
        coalesce('person:' || person_key, 'company:' || parent_number, 'entry:' || link) AS source_id,
        'company:' || company_number AS target_id
    FROM latest_entries
    WHERE kind IN ('individual', 'corporate', 'legal', 'protected') AND company_number IS NOT NULL
), node_names AS (
    SELECT source_id AS node_id, name FROM controls WHERE name IS NOT NULL
    GROUP BY source_id, name
    QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY count(*) DESC, name) = 1
)
SELECT
    source_id,
    target_id,
    (SELECT name FROM node_names WHERE node_id = source_id) AS source_name,
    (SELECT name FROM node_names WHERE node_id = target_id) AS target_name,
    count(*) AS entries,
    bool_or(active) AS is_active,
    min(notified_day) AS first_notified,
    list_sort(list_distinct(flatten(list(coalesce(natures_of_control, []))))) AS natures
FROM controls
GROUP BY source_id, target_id
