-- uses: curated_lines, line_dates
WITH fresh AS (
    SELECT min(line_id) AS line_id, snapshot_date, count(*) AS copies
    FROM line_verdicts AS now JOIN line_dates USING (snapshot_date)
    WHERE verdict = 'valid' AND NOT EXISTS (
        FROM line_verdicts AS was WHERE was.snapshot_date = previous_date AND was.line_text = now.line_text
    )
    GROUP BY snapshot_date, line_text
)
SELECT * FROM fresh JOIN curated_lines USING (line_id)
