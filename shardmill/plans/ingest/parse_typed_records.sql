-- uses: typed_lines
SELECT typed_lines.* FROM typed_lines JOIN line_verdicts USING (line_id) WHERE verdict = 'valid'
