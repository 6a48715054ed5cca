-- uses: direct_control
SELECT
    a.person_key AS person_a, b.person_key AS person_b,
    count(*) AS shared_companies, min(company_number) AS first_company
FROM direct_control AS a JOIN direct_control AS b USING (company_number)
WHERE a.person_key < b.person_key
GROUP BY ALL
HAVING count(*) >= 2
