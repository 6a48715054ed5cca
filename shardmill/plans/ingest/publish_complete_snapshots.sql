-- uses: check_summary_totals, curate_snapshot_lines
WITH releases AS (
    SELECT feed_id, max(snapshot_date) FILTER (verdict = 'match') AS published_date, max(snapshot_date) AS newest_date
    FROM check_summary_totals
    GROUP BY feed_id
)
SELECT
    line_id, feed_id, published_date AS snapshot_date, (newest_date - published_date)::INTEGER AS days_behind,
    curated.* EXCLUDE (line_id, snapshot_date)
FROM curate_snapshot_lines AS curated
JOIN (SELECT line_id, feed_id FROM snapshot_lines) USING (line_id)
JOIN releases USING (feed_id)
WHERE curated.snapshot_date = published_date
