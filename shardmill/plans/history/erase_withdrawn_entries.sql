-- uses: flatten_records
WITH aged AS (
    SELECT *, dense_rank() OVER (ORDER BY snapshot_date DESC) AS age FROM flatten_records
), judged AS (
    SELECT *, self IS NOT NULL AND min(age) OVER (PARTITION BY self) > 2 AS erased FROM aged
)
SELECT
    record_id, snapshot_date, erased, self AS link, company_number, kind, etag, notified_on, ceased_on,
    natures_of_control,
    CASE WHEN NOT erased THEN COLUMNS([
        'name', 'nationality', 'country_of_residence', 'title', 'forename', 'middle_name', 'surname', 'month', 'year',
        'premises', 'address_line_1', 'address_line_2', 'locality', 'region', 'postal_code', 'country'
    ]) END
FROM judged
