-- uses: snapshot_entries, record_dates
WITH numbered AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS number FROM record_dates),
islands AS (
    SELECT *, number - row_number() OVER (PARTITION BY link, etag ORDER BY number) AS island
    FROM snapshot_entries JOIN numbered USING (snapshot_date)
),
runs AS (
    SELECT link, min(snapshot_date) AS valid_from, max(number) + 1 AS number FROM islands GROUP BY link, etag, island
)
SELECT
    runs.link,
    row_number() OVER (PARTITION BY runs.link ORDER BY valid_from)::INTEGER AS version_no,
    valid_from,
    numbered.snapshot_date AS valid_to,
    numbered.snapshot_date IS NULL AS is_current,
    etag, company_number, name
FROM runs
LEFT JOIN numbered USING (number)
JOIN snapshot_entries AS opening ON opening.link = runs.link AND opening.snapshot_date = valid_from
