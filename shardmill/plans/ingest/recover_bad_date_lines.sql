-- uses: curated_lines
SELECT line_id, bad_fields, curated_lines.* EXCLUDE (line_id)
FROM curated_lines JOIN line_verdicts USING (line_id)
WHERE verdict = 'bad_date'
