-- uses: snapshot_entries, record_dates
WITH kept AS (
    SELECT * EXCLUDE (record_id) FROM flatten_records WHERE record_id IN (SELECT record_id FROM snapshot_entries)
),
later AS (SELECT kept.* FROM kept JOIN record_dates USING (snapshot_date) WHERE previous_date IS NOT NULL),
earlier AS (
    SELECT kept.* REPLACE (record_dates.snapshot_date AS snapshot_date)
    FROM kept JOIN record_dates ON kept.snapshot_date = previous_date
)
SELECT
    snapshot_date,
    self AS link,
    CASE WHEN was.self IS NULL THEN 'added' WHEN now.self IS NULL THEN 'removed' ELSE 'changed' END AS change,
    if(now.self IS NULL, was.company_number, now.company_number) AS company_number,
    was.etag AS old_etag,
    now.etag AS new_etag
FROM (FROM later EXCEPT FROM earlier) AS now
FULL JOIN (FROM earlier EXCEPT FROM later) AS was USING (snapshot_date, self)
