-- uses: line_verdicts
SELECT line_id, feed_id, snapshot_date, shard, line_no, verdict AS reason, line_text
FROM line_verdicts
WHERE verdict NOT IN ('valid', 'blank')
