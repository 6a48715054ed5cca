-- Each parent with each company it holds, itself included, and the least fraction of the shares.
-- uses: active_records
SELECT parent_number AS parent, company_number AS child, max(share_floor) / 100 AS fraction
FROM active_records
WHERE parent_number IS NOT NULL
GROUP BY ALL
