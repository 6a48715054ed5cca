-- uses: latest_entries
SELECT
    company_number,
    sum(share_floor)::BIGINT AS floor_total,
    count(share_floor) AS holders,
    count(*) FILTER (share_floor >= 50) AS majority_holders
FROM latest_entries
WHERE active AND company_number IS NOT NULL
GROUP BY company_number
HAVING floor_total > 100
