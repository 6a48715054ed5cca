-- The known fields of the lines that are valid, or would be with null for their unreadable dates.
-- uses: line_verdicts
SELECT
    line_id,
    document ->> '$.company_number' AS company_number,
    document ->> '$.data.name' AS name,
    document ->> '$.data.kind' AS kind,
    try_cast(document ->> '$.data.ceased' AS BOOLEAN) AS ceased,
    CASE WHEN NOT contains(coalesce(bad_fields, ''), 'ceased_on')
        THEN try_cast(document ->> '$.data.ceased_on' AS DATE)
    END AS ceased_on,
    CASE WHEN NOT contains(coalesce(bad_fields, ''), 'notified_on')
        THEN try_cast(document ->> '$.data.notified_on' AS DATE)
    END AS notified_on,
    document ->> '$.data.name_elements.title' AS title,
    document ->> '$.data.name_elements.forename' AS forename,
    document ->> '$.data.name_elements.surname' AS surname,
    try_cast(document ->> '$.data.date_of_birth.month' AS INTEGER) AS birth_month,
    try_cast(document ->> '$.data.date_of_birth.year' AS INTEGER) AS birth_year,
    document ->> '$.data.country_of_residence' AS country_of_residence,
    document ->> '$.data.address.address_line_1' AS address_line_1,
    document ->> '$.data.address.address_line_2' AS address_line_2,
    document ->> '$.data.address.country' AS country,
    document ->> '$.data.address.locality' AS locality,
    document ->> '$.data.address.postal_code' AS postal_code,
    document ->> '$.data.address.premises' AS premises,
    document ->> '$.data.identification.registration_number' AS registration_number,
    document ->> '$.data.identification.country_registered' AS country_registered,
    document ->> '$.data.identification.legal_authority' AS legal_authority,
    document ->> '$.data.identification.legal_form' AS legal_form,
    document ->> '$.data.identification.place_registered' AS place_registered,
    CASE WHEN NOT contains(coalesce(bad_fields, ''), 'appointment_verification_statement_date')
        THEN try_cast(document ->> '$.data.verification_details.appointment_verification_statement_date' AS DATE)
    END AS appointment_verification_statement_date,
    CASE WHEN NOT contains(coalesce(bad_fields, ''), 'appointment_verification_statement_due_on')
        THEN try_cast(document ->> '$.data.verification_details.appointment_verification_statement_due_on' AS DATE)
    END AS appointment_verification_statement_due_on,
    document ->> '$.data.etag' AS etag,
    document ->> '$.data.links.self' AS link,
    document ->> '$.data.nationality' AS nationality,
    try_cast(document -> '$.data.natures_of_control' AS VARCHAR[]) AS natures_of_control,
    try_cast(document -> '$.data.verification_details.anti_money_laundering_supervisory_bodies' AS VARCHAR[])
        AS anti_money_laundering_supervisory_bodies
FROM line_verdicts
WHERE verdict IN ('valid', 'bad_date')
