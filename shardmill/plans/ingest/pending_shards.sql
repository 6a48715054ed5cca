-- uses: request_shards
SELECT
    feed_id, snapshot_date, shard, file_name,
    count(DISTINCT request_id) AS request_count,
    min(requested_at) AS first_requested_at
FROM request_shards AS wanted
WHERE NOT EXISTS (FROM landed_files WHERE feed_id = wanted.feed_id AND object_key = wanted.raw_key)
GROUP BY ALL
