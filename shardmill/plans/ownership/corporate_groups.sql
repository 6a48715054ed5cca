-- uses: holding_chains
WITH RECURSIVE ties AS (
    SELECT unnest([parent, child]) AS one, unnest([child, parent]) AS other FROM holdings WHERE parent != child
),
connected (company_number, member) AS (
    SELECT one, one FROM ties
    UNION
    SELECT company_number, other FROM connected JOIN ties ON one = member
),
members AS (
    SELECT
        company_number, min(member) AS group_id, count(*) AS group_size,
        company_number NOT IN (SELECT bottom FROM holding_chains) AS is_top
    FROM connected
    GROUP BY company_number
),
levels AS (
    SELECT bottom AS company_number, min(steps) AS steps
    FROM holding_chains
    WHERE top IN (SELECT company_number FROM members WHERE is_top)
    GROUP BY bottom
)
SELECT members.*, if(is_top, 0, steps) AS level FROM members LEFT JOIN levels USING (company_number)
