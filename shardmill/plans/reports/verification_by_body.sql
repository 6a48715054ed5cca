-- uses: latest_entries
SELECT
    body,
    count(*) AS entries,
    count(DISTINCT company_number) AS companies,
    count(stated_day - verified_day) AS timed_entries,
    median(stated_day - verified_day)::DOUBLE AS median_lag_days
FROM latest_entries, unnest(list_distinct(anti_money_laundering_supervisory_bodies)) AS listed (body)
GROUP BY body
