-- uses: parse_typed_records, latest_entries
SELECT DISTINCT
    link, coalesce(line.ceased_on, DATE '1970-01-01') AS ceased_on, known.company_number, known.name, known.kind
FROM parse_typed_records AS line JOIN latest_entries AS known USING (link)
WHERE known.active AND (line.ceased OR line.ceased_on IS NOT NULL)
