WITH names AS (SELECT DISTINCT lower(trim(data.name, ' ')) AS name FROM control_records WHERE data.kind = 'corporate'),
grams AS (
    SELECT DISTINCT name, substr(name, place, 3) AS gram FROM names, range(1, length(name) - 1) AS places (place)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY name) AS size FROM grams)
SELECT a.name AS name_a, b.name AS name_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized AS a JOIN sized AS b ON a.gram = b.gram AND a.name < b.name
GROUP BY a.name, b.name, a.size, b.size
HAVING similarity >= 0.75
