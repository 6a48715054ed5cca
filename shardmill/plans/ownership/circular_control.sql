-- uses: holding_chains
WITH reach AS (
    SELECT top, bottom, min(steps) AS steps FROM holding_chains GROUP BY ALL
    UNION
    SELECT parent, parent, 0 FROM holdings
),
loops AS (
    SELECT top AS company_number, min(steps) + 1 AS shortest_loop
    FROM reach JOIN holdings ON parent = bottom AND child = top
    GROUP BY top
)
SELECT company_number, min(there.bottom) AS ring_id, count(*) AS ring_size, shortest_loop
FROM loops
JOIN reach AS there ON there.top = company_number
JOIN reach AS back ON back.top = there.bottom AND back.bottom = company_number
GROUP BY ALL
