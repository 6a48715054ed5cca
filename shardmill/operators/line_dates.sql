-- The dates of the unzipped lines, each with the one before it.
SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
FROM (SELECT DISTINCT snapshot_date FROM snapshot_lines)
