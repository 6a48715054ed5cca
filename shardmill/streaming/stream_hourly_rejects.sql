-- uses: line_verdicts
SELECT
    feed_id,
    to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS window_start,
    count(*) AS total_lines,
    count(*) FILTER (verdict = 'blank') AS blank_lines,
    count(*) FILTER (verdict NOT IN ('blank', 'valid')) AS rejected_lines,
    count(*) FILTER (verdict = 'valid') AS valid_lines,
    rejected_lines / nullif(total_lines - blank_lines, 0) AS reject_share
FROM line_verdicts
GROUP BY feed_id, window_start
