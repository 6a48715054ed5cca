-- uses: normalize_records, readable_dates
SELECT
    strftime(snapshot_date, '%Y') AS year,
    strftime(snapshot_date, '%m') AS month,
    strftime(snapshot_date, '%d') AS day,
    count(*) AS row_count,
    count(DISTINCT record_id) AS record_count,
    count(DISTINCT company_number) AS company_count,
    count(readable_dates.day) AS dated_rows,
    count(try_cast(normalize_records.year AS SMALLINT)) AS birth_year_rows
FROM normalize_records LEFT JOIN readable_dates ON text = notified_on
GROUP BY snapshot_date
