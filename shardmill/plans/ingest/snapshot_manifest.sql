-- uses: request_shards
SELECT
    request_id, feed_id, snapshot_date, shard, file_name,
    base_url || '/' || file_name AS url,
    replace(file_name, '.zip', '.txt') AS text_name,
    replace(file_name, '.zip', '.parquet') AS parquet_name,
    replace(file_name, '.zip', '.csv') AS csv_name,
    raw_key
FROM request_shards
