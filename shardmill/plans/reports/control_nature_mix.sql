-- uses: described_records
WITH natures AS (
    SELECT snapshot_date, nature, kind_or_default, link, company_number
    FROM described_records, unnest(natures_of_control) AS listed (nature)
    WHERE active AND nature IS NOT NULL
)
SELECT
    snapshot_date, nature, kind_or_default AS kind, false AS is_total,
    count(DISTINCT link) AS entries, count(DISTINCT company_number) AS companies
FROM natures
GROUP BY ALL
UNION ALL
SELECT snapshot_date, nature, 'all', true, count(DISTINCT link), count(DISTINCT company_number)
FROM natures
GROUP BY ALL
