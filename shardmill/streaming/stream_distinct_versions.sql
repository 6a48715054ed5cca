-- uses: parse_typed_records
SELECT DISTINCT company_number, link, coalesce(etag, 'No data provided') AS etag
FROM parse_typed_records
WHERE link IS NOT NULL
