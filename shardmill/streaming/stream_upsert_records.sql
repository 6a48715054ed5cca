-- uses: parse_typed_records
SELECT
    link, company_number, kind, name, etag, notified_on, ceased_on,
    min(snapshot_date) OVER (PARTITION BY link) AS first_seen,
    snapshot_date AS last_seen,
    count(*) OVER (PARTITION BY link) AS sightings
FROM parse_typed_records JOIN snapshot_lines USING (line_id)
WHERE link IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY link ORDER BY snapshot_date DESC, line_id DESC) = 1
