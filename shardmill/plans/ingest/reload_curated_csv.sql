-- uses: curate_snapshot_lines
SELECT
    snapshot_date,
    company_number,
    nullif(name, 'No data provided') AS name,
    nullif(kind, 'No data provided') AS kind,
    ceased,
    nullif(ceased_on, DATE '1970-01-01') AS ceased_on,
    nullif(notified_on, DATE '1970-01-01') AS notified_on,
    nullif(title, 'No data provided') AS title,
    nullif(forename, 'No data provided') AS forename,
    nullif(surname, 'No data provided') AS surname,
    nullif(birth_month, 0) AS birth_month,
    nullif(birth_year, 0) AS birth_year,
    nullif(country_of_residence, 'No data provided') AS country_of_residence,
    nullif(address_line_1, 'No data provided') AS address_line_1,
    nullif(address_line_2, 'No data provided') AS address_line_2,
    nullif(country, 'No data provided') AS country,
    nullif(locality, 'No data provided') AS locality,
    nullif(postal_code, 'No data provided') AS postal_code,
    nullif(premises, 'No data provided') AS premises,
    nullif(registration_number, 'No data provided') AS registration_number,
    nullif(country_registered, 'No data provided') AS country_registered,
    nullif(legal_authority, 'No data provided') AS legal_authority,
    nullif(legal_form, 'No data provided') AS legal_form,
    nullif(place_registered, 'No data provided') AS place_registered,
    nullif(appointment_verification_statement_date, DATE '1970-01-01') AS appointment_verification_statement_date,
    nullif(appointment_verification_statement_due_on, DATE '1970-01-01') AS appointment_verification_statement_due_on,
    nullif(etag, 'No data provided') AS etag,
    nullif(link, 'No data provided') AS link
FROM curate_snapshot_lines
