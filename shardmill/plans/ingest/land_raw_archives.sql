WITH served AS (
    SELECT
        archive_id,
        strftime(snapshot_date, 'raw/year=%Y/month=%m/day=%d/') || file_name AS object_key,
        octet_length(content) AS size_bytes,
        sha256(content) AS sha256
    FROM shard_archives
    WHERE http_status = 200 AND content IS NOT NULL
)
SELECT archive_id, feed_id, if(object_key IS NULL, 'failed', 'landed') AS status, object_key, size_bytes, sha256
FROM shard_archives LEFT JOIN served USING (archive_id)
