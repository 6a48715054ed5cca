-- uses: request_shards
SELECT request_id, shard, wanted.feed_id, wanted.file_name, archive_id IS NOT NULL AS fulfilled, archive_id, served_at
FROM request_shards AS wanted
LEFT JOIN shard_archives AS served
    ON served.feed_id = wanted.feed_id
    AND served.file_name = wanted.file_name
    AND http_status = 200
    AND served_at BETWEEN requested_at - INTERVAL 24 HOUR AND requested_at + INTERVAL 6 HOUR
QUALIFY row_number() OVER (PARTITION BY request_id, shard ORDER BY served_at, archive_id) = 1
