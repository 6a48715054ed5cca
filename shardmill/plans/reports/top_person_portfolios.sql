-- uses: active_records
SELECT
    person_key,
    row_number() OVER (ORDER BY count(DISTINCT company_number) DESC, person_key)::INTEGER AS position,
    count(DISTINCT company_number) AS companies,
    count(DISTINCT compact_postal_code) AS postal_codes,
    min(notified_day) AS first_notified
FROM active_records
WHERE person_key IS NOT NULL
GROUP BY person_key
QUALIFY position <= 100
