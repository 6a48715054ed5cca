-- uses: latest_entries
WITH spells AS (
    SELECT
        company_number,
        max(coalesce(ceased_day, 'infinity')) OVER (
            PARTITION BY company_number ORDER BY notified_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS gap_start,
        notified_day AS gap_end
    FROM latest_entries
    WHERE has_spell AND company_number IS NOT NULL AND kind IN ('individual', 'corporate', 'legal', 'protected')
)
SELECT *, date_diff('day', gap_start, gap_end)::INTEGER AS gap_days FROM spells WHERE gap_start < gap_end
