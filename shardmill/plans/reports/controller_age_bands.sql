-- uses: latest_entries
WITH ages AS (
    SELECT
        year(notified_day)::INTEGER AS notified_year,
        year(notified_day) - year::HUGEINT - (month(notified_day) < month)::INTEGER AS age
    FROM latest_entries
    WHERE kind = 'individual' AND month BETWEEN 1 AND 12
)
SELECT
    notified_year,
    (age // 10 * 10)::INTEGER AS age_band,
    count(*) AS entries,
    count(*) FILTER (age < 18) AS minors,
    count(*) / sum(count(*)) OVER (PARTITION BY notified_year) AS year_share
FROM ages
WHERE age BETWEEN 0 AND 119
GROUP BY notified_year, age_band
