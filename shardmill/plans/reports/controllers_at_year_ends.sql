-- uses: latest_entries
WITH year_ends AS (SELECT make_date(range, 12, 31) AS as_of FROM range(2016, 2200))
SELECT as_of, kind_or_default AS kind, count(*) AS entries, count(DISTINCT company_number) AS companies
FROM latest_entries JOIN year_ends ON as_of BETWEEN notified_day AND snapshot_date
WHERE has_spell AND (active OR as_of < ceased_day)
GROUP BY ALL
