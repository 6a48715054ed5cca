-- uses: described_records
WITH checked AS (
    SELECT
        record_id,
        unnest([
            CASE WHEN month < 1 OR month > 12 THEN 'birth_month' END,
            CASE WHEN year < 1900 OR year > year(snapshot_date) THEN 'birth_year' END,
            CASE WHEN greatest(notified_day, ceased_day) > snapshot_date THEN 'future_date' END,
            CASE WHEN ceased_day < notified_day THEN 'ceased_before_notified' END,
            CASE WHEN ceased IS TRUE AND ceased_day IS NULL THEN 'ceased_without_date' END,
            CASE WHEN ceased IS FALSE AND ceased_day IS NOT NULL THEN 'dated_but_not_ceased' END
        ]) AS rule,
        snapshot_date, company_number
    FROM described_records
)
SELECT * FROM checked WHERE rule IS NOT NULL
