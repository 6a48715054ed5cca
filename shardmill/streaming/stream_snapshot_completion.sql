WITH shards AS (
    SELECT feed_id, snapshot_date, shard, min(received_at) AS arrived_at, count(*) AS lines
    FROM snapshot_lines
    WHERE shard BETWEEN 1 AND 31
    GROUP BY ALL
),
snapshots AS (
    SELECT
        feed_id, snapshot_date, list(shard) AS seen, max(arrived_at) AS last_arrival, sum(lines)::BIGINT AS line_count
    FROM shards
    GROUP BY ALL
)
SELECT
    feed_id, snapshot_date,
    len(seen)::INTEGER AS shards_seen,
    len(seen) = 31 AS is_complete,
    coalesce(array_to_string([shard FOR shard IN range(1, 32) IF NOT list_contains(seen, shard)], ','), '')
        AS missing_shards,
    CASE WHEN is_complete THEN last_arrival END AS completed_at,
    line_count
FROM snapshots
