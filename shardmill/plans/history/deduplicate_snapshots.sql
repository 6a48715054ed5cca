-- uses: described_records
WITH grouped AS (
    SELECT max(record_id) AS record_id, count(*) AS copies, count(DISTINCT [etag]) AS etag_count
    FROM described_records
    WHERE link IS NOT NULL
    GROUP BY snapshot_date, link
    UNION ALL
    SELECT record_id, 1, 1 FROM described_records WHERE link IS NULL
)
SELECT record_id, snapshot_date, link, company_number, etag, copies, etag_count
FROM grouped JOIN described_records USING (record_id)
