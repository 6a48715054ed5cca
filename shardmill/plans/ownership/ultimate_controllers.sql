-- uses: holding_chains
WITH ways AS (
    SELECT top, bottom, steps FROM holding_chains
    UNION
    SELECT company_number, company_number, 0 FROM active_records
)
SELECT bottom AS company_number, person_key, steps AS depth, top AS via_company
FROM active_records JOIN ways ON top = active_records.company_number
WHERE person_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY bottom, person_key ORDER BY steps, top) = 1
