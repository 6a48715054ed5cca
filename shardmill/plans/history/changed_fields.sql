-- uses: snapshot_entries, record_dates
WITH texts AS (
    SELECT
        snapshot_date,
        self AS link,
        list_aggregate(list_sort(list_distinct(natures_of_control)), 'string_agg', ',') AS natures_of_control,
        COLUMNS(* EXCLUDE (
            record_id, snapshot_date, natures_of_control, anti_money_laundering_supervisory_bodies, exemptions
        ))::VARCHAR
    FROM flatten_records
    WHERE record_id IN (SELECT record_id FROM snapshot_entries)
),
cells AS (FROM texts UNPIVOT INCLUDE NULLS (text FOR field IN (COLUMNS(* EXCLUDE (snapshot_date, link)))))
SELECT now.snapshot_date, now.link, now.field, was.text AS old_value, now.text AS new_value
FROM cells AS now
JOIN record_dates USING (snapshot_date)
JOIN cells AS was ON (was.snapshot_date, was.link, was.field) = (previous_date, now.link, now.field)
WHERE was.text IS DISTINCT FROM now.text
