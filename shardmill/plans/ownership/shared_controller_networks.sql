-- uses: direct_control
WITH RECURSIVE ties AS (
    SELECT DISTINCT a.company_number AS one, b.company_number AS other
    FROM direct_control AS a JOIN direct_control AS b USING (person_key)
),
reached (origin, company_number) AS (
    SELECT company_number, company_number FROM direct_control
    UNION
    SELECT origin, other FROM reached JOIN ties ON one = company_number WHERE origin < other
),
members AS (SELECT company_number, min(origin) AS network_id FROM reached GROUP BY ALL),
networks AS (
    SELECT
        network_id, count(DISTINCT company_number) AS network_companies, count(DISTINCT person_key) AS network_people
    FROM members JOIN direct_control USING (company_number)
    GROUP BY ALL
)
SELECT * FROM members JOIN networks USING (network_id)
