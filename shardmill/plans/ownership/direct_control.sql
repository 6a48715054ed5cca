-- uses: active_records
SELECT DISTINCT person_key, company_number FROM active_records WHERE person_key IS NOT NULL
