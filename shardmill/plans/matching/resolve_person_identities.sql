-- uses: described_records
WITH RECURSIVE spellings AS (
    SELECT DISTINCT person_key, year, month, compact_postal_code FROM described_records WHERE person_key IS NOT NULL
),
matches AS (
    -- DuckDB's edit distance counts bytes, so a character is cut out of one key, or out of both, at every place.
    SELECT DISTINCT unnest([a.person_key, b.person_key]) AS one, unnest([b.person_key, a.person_key]) AS other
    FROM spellings AS a
    JOIN spellings AS b USING (year, month, compact_postal_code),
        range(1, length(a.person_key) + 1) AS places (place)
    WHERE a.person_key != b.person_key
        AND left(a.person_key, place - 1) || substr(a.person_key, place + 1)
            IN (b.person_key, left(b.person_key, place - 1) || substr(b.person_key, place + 1))
),
reached (origin, person_key) AS (
    SELECT person_key, person_key FROM spellings
    UNION
    SELECT origin, other FROM reached JOIN matches ON one = person_key
),
members AS (SELECT person_key, min(origin) AS identity_key FROM reached GROUP BY ALL),
identities AS (
    SELECT identity_key, count(DISTINCT person_key) AS spellings, count(DISTINCT company_number) AS companies
    FROM members JOIN described_records USING (person_key)
    GROUP BY ALL
)
SELECT * FROM members JOIN identities USING (identity_key)
