-- Every chain of holdings that visits no number twice.
-- uses: holdings
WITH RECURSIVE chains (top, bottom, numbers, fraction) AS (
    SELECT parent, child, [parent, child], fraction FROM holdings WHERE parent != child
    UNION ALL
    SELECT top, child, list_append(numbers, child), chains.fraction * holdings.fraction
    FROM chains JOIN holdings ON parent = bottom
    WHERE NOT list_contains(numbers, child)
)
SELECT top, bottom, (len(numbers) - 1)::INTEGER AS steps, fraction FROM chains
