-- uses: latest_entries
WITH companies AS (
    SELECT company_number AS parent_number, count(*) FILTER (active) AS parent_active_entries
    FROM latest_entries
    GROUP BY company_number
)
SELECT
    link, company_number, name, parent_number,
    CASE
        WHEN parent_number IS NULL THEN 'no_number'
        WHEN parent_number = company_number THEN 'self'
        WHEN parent_number IN (SELECT company_number FROM latest_entries) THEN 'registered'
        ELSE 'outside'
    END AS status,
    parent_active_entries
FROM latest_entries LEFT JOIN companies USING (parent_number)
WHERE kind = 'corporate'
