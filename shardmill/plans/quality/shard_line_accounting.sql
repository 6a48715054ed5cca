-- uses: line_verdicts
SELECT
    feed_id, snapshot_date, shard,
    count(*) AS total_lines,
    count(*) FILTER (verdict = 'blank') AS blank_lines,
    count(*) FILTER (verdict NOT IN ('blank', 'valid')) AS rejected_lines,
    count(*) FILTER (verdict = 'valid') AS valid_lines,
    valid_lines - count(DISTINCT line_text) FILTER (verdict = 'valid') AS repeated_lines,
    count(DISTINCT document ->> '$.company_number') FILTER (verdict = 'valid') AS companies,
    sum(strlen(raw_line))::BIGINT AS text_bytes
FROM line_verdicts
GROUP BY feed_id, snapshot_date, shard
