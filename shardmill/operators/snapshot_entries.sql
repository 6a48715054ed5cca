-- The last-loaded record of each link in each snapshot.
-- uses: described_records
SELECT * FROM described_records
WHERE link IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY snapshot_date, link ORDER BY record_id DESC) = 1
