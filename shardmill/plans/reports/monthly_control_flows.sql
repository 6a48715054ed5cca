-- uses: latest_entries
WITH months AS (
    SELECT DISTINCT kind_or_default, date_trunc('month', unnest([notified_day, ceased_day]))::DATE AS month_start
    FROM latest_entries
    WHERE has_spell
)
SELECT
    kind_or_default AS kind,
    month_start,
    count(*) FILTER (notified_day BETWEEN month_start AND last_day(month_start)) AS started,
    count(*) FILTER (ceased_day BETWEEN month_start AND last_day(month_start)) AS ended,
    count(*) FILTER (notified_day <= last_day(month_start) AND (active OR ceased_day > last_day(month_start)))
        AS in_force
FROM months JOIN latest_entries USING (kind_or_default)
WHERE has_spell AND month_start IS NOT NULL
GROUP BY ALL
