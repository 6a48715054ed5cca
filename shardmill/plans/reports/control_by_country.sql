-- uses: described_records, record_dates
WITH counts AS (
    SELECT
        snapshot_date,
        lower(trim(if(kind = 'individual', country_of_residence, country_registered), ' ')) AS country,
        count(DISTINCT company_number) FILTER (kind = 'individual') AS via_individuals,
        count(DISTINCT company_number) FILTER (kind = 'corporate') AS via_corporates,
        count(DISTINCT company_number) AS companies
    FROM described_records
    WHERE active AND company_number IS NOT NULL AND kind IN ('individual', 'corporate')
    GROUP BY ALL
)
SELECT now.*, CASE WHEN previous_date IS NOT NULL THEN now.companies - coalesce(was.companies, 0) END AS change
FROM counts AS now
JOIN record_dates USING (snapshot_date)
LEFT JOIN counts AS was ON was.snapshot_date = previous_date AND was.country = now.country
WHERE now.country != ''
