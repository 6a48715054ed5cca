-- 150 terms of the series, far more than the job's tolerance of 0.1% needs.
-- uses: holdings
WITH RECURSIVE shares AS (
    SELECT parent, child, 0.85::DOUBLE / count(*) OVER (PARTITION BY child) AS share FROM holdings WHERE parent != child
),
terms (company_number, step, amount) AS (
    SELECT DISTINCT unnest([parent, child]), 1, 0.15::DOUBLE FROM shares
    UNION ALL
    SELECT parent, step + 1, sum(amount * share)
    FROM terms JOIN shares ON child = company_number
    WHERE step < 150
    GROUP BY ALL
)
SELECT
    company_number,
    (SELECT count(*) FROM shares WHERE parent = company_number) AS direct_holdings,
    sum(amount) AS score
FROM terms
GROUP BY company_number
