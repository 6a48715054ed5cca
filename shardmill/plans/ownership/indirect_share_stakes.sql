-- uses: holding_chains
SELECT
    top AS holder_number, bottom AS company_number,
    sum(fraction) AS min_stake, count(*) AS chain_count, min(steps) AS shortest_chain
FROM holding_chains
WHERE fraction IS NOT NULL
GROUP BY ALL
