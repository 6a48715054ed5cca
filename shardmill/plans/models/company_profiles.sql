-- uses: latest_entries
SELECT
    company_number,
    ln(count(*)) AS log_entries,
    count(*) FILTER (active) / count(*) AS active_share,
    count(*) FILTER (kind = 'individual') / count(*) AS individual_share,
    count(*) FILTER (kind = 'corporate') / count(*) AS corporate_share,
    count(*) FILTER (list_contains(natures_of_control, 'appoint')) / count(*) AS appoint_share
FROM latest_entries
WHERE company_number IS NOT NULL
GROUP BY company_number
