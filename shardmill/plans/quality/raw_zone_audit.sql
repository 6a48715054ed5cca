-- uses: land_raw_archives
WITH expected AS (
    SELECT feed_id, object_key, size_bytes AS expected_bytes
    FROM land_raw_archives JOIN shard_archives USING (archive_id, feed_id)
    WHERE status = 'landed'
    QUALIFY row_number() OVER (PARTITION BY feed_id, object_key ORDER BY served_at DESC, archive_id DESC) = 1
),
listed AS (
    SELECT DISTINCT feed_id, object_key, size_bytes AS stored_bytes FROM landed_files WHERE object_key LIKE 'raw/%'
)
SELECT
    feed_id, object_key,
    CASE
        WHEN stored_bytes IS NULL THEN 'missing'
        WHEN expected_bytes IS NULL THEN 'stray'
        WHEN expected_bytes = stored_bytes THEN 'ok'
        ELSE 'wrong_size'
    END AS finding,
    expected_bytes, stored_bytes
FROM expected FULL JOIN listed USING (feed_id, object_key)
