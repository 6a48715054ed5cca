-- uses: curated_lines
SELECT line_id, snapshot_date, curated_lines.* EXCLUDE (line_id)
FROM curated_lines JOIN line_verdicts USING (line_id)
WHERE verdict = 'valid'
