-- uses: latest_entries, parse_typed_records
WITH offers AS (
    SELECT link, company_number, kind, name, etag, notified_on, ceased_on, snapshot_date AS last_seen, line_id
    FROM parse_typed_records JOIN snapshot_lines USING (line_id)
    WHERE link IS NOT NULL
    UNION ALL
    SELECT link, company_number, kind, name, etag, notified_day, ceased_day, snapshot_date, NULL FROM latest_entries
),
winners AS (
    FROM offers QUALIFY row_number() OVER (PARTITION BY link ORDER BY last_seen DESC, line_id DESC NULLS LAST) = 1
)
SELECT
    winners.* EXCLUDE (line_id),
    CASE
        WHEN seed.link IS NULL THEN 'inserted'
        WHEN line_id IS NULL THEN 'untouched'
        WHEN seed.etag IS NOT DISTINCT FROM winners.etag THEN 'confirmed'
        ELSE 'updated'
    END AS action
FROM winners LEFT JOIN latest_entries AS seed ON seed.link = winners.link
