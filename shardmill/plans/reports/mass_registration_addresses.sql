-- uses: active_records
WITH filed AS (
    SELECT
        compact_postal_code AS postal_code,
        nullif(lower(trim(premises, ' ')), '') AS premises,
        nullif(lower(trim(locality, ' ')), '') AS locality,
        company_number, person_key
    FROM active_records
),
addresses AS (
    SELECT postal_code, premises, count(DISTINCT company_number) AS companies, count(DISTINCT person_key) AS people
    FROM filed
    WHERE postal_code IS NOT NULL AND premises IS NOT NULL
    GROUP BY ALL
),
localities AS (
    SELECT postal_code, premises, locality
    FROM filed
    WHERE locality IS NOT NULL
    GROUP BY postal_code, premises, locality
    QUALIFY row_number() OVER (
        PARTITION BY postal_code, premises ORDER BY count(DISTINCT company_number) DESC, locality
    ) = 1
)
SELECT * FROM addresses LEFT JOIN localities USING (postal_code, premises) WHERE companies >= 5
