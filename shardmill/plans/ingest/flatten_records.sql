WITH opened AS (SELECT record_id, snapshot_date, company_number, data.* FROM control_records)
SELECT
    record_id, snapshot_date, company_number, name, kind, etag, ceased, ceased_on, notified_on, country_of_residence,
    nationality, natures_of_control, name_elements.*, date_of_birth.*, address.*, identification.*,
    verification_details.*, links.*, statement, exemptions
FROM opened
