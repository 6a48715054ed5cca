-- uses: snapshot_entries
SELECT * FROM snapshot_entries WHERE snapshot_date = (SELECT max(snapshot_date) FROM control_records)
