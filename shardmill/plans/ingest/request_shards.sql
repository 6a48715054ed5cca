-- Each request with each shard it asks for.
WITH requests AS (
    SELECT DISTINCT * REPLACE (coalesce(snapshot_date, make_timestamp(epoch_us(requested_at))::DATE) AS snapshot_date)
    FROM ingest_requests
)
SELECT
    requests.*,
    number::INTEGER AS shard,
    'psc-snapshot-' || snapshot_date || '_' || number || 'of31.zip' AS file_name,
    strftime(snapshot_date, 'raw/year=%Y/month=%m/day=%d/') || file_name AS raw_key
FROM requests
JOIN range(1, 32) AS shards (number) ON number BETWEEN coalesce(first_shard, 1) AND coalesce(last_shard, 31)
