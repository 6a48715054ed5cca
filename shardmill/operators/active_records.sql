-- uses: described_records
SELECT * FROM described_records
WHERE snapshot_date = (SELECT max(snapshot_date) FROM control_records) AND active AND company_number IS NOT NULL
