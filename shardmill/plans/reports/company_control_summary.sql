-- uses: latest_entries
SELECT
    company_number,
    count(*) AS entries,
    count(*) FILTER (active) AS active_entries,
    count(*) FILTER (active AND kind = 'individual') AS active_individuals,
    count(*) FILTER (active AND kind = 'corporate') AS active_corporates,
    min(notified_day) AS first_notified,
    max(ceased_day) AS last_ceased,
    CASE count(*) FILTER (active AND kind IN ('individual', 'corporate', 'legal', 'protected'))
        WHEN 0 THEN 'none' WHEN 1 THEN 'sole' ELSE 'joint'
    END AS control_state
FROM latest_entries
WHERE company_number IS NOT NULL
GROUP BY company_number
