-- uses: snapshot_entries, record_dates
WITH sightings AS (
    SELECT link, 'start' AS event, company_number, notified_day AS event_date, snapshot_date FROM snapshot_entries
    UNION ALL
    SELECT link, 'end', company_number, ceased_day, snapshot_date FROM snapshot_entries WHERE ceased_day IS NOT NULL
), first_sightings AS (
    SELECT * FROM sightings QUALIFY row_number() OVER (PARTITION BY link, event ORDER BY snapshot_date) = 1
)
SELECT
    link, event, company_number, event_date, snapshot_date AS first_seen,
    greatest(previous_date - event_date, 0)::INTEGER AS min_delay_days,
    greatest(snapshot_date - event_date, 0)::INTEGER AS max_delay_days
FROM first_sightings JOIN record_dates USING (snapshot_date)
WHERE event_date IS NOT NULL AND previous_date IS NOT NULL
