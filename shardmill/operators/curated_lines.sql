-- The curated columns of the typed lines.
-- uses: typed_lines
SELECT
    line_id,
    company_number,
    coalesce(name, 'No data provided') AS name,
    coalesce(kind, 'No data provided') AS kind,
    coalesce(ceased, false) AS ceased,
    coalesce(ceased_on, DATE '1970-01-01') AS ceased_on,
    coalesce(notified_on, DATE '1970-01-01') AS notified_on,
    coalesce(title, 'No data provided') AS title,
    coalesce(forename, 'No data provided') AS forename,
    coalesce(surname, 'No data provided') AS surname,
    coalesce(birth_month, 0) AS birth_month,
    coalesce(birth_year, 0) AS birth_year,
    coalesce(country_of_residence, 'No data provided') AS country_of_residence,
    coalesce(address_line_1, 'No data provided') AS address_line_1,
    coalesce(address_line_2, 'No data provided') AS address_line_2,
    coalesce(country, 'No data provided') AS country,
    coalesce(locality, 'No data provided') AS locality,
    coalesce(postal_code, 'No data provided') AS postal_code,
    coalesce(premises, 'No data provided') AS premises,
    coalesce(registration_number, 'No data provided') AS registration_number,
    coalesce(country_registered, 'No data provided') AS country_registered,
    coalesce(legal_authority, 'No data provided') AS legal_authority,
    coalesce(legal_form, 'No data provided') AS legal_form,
    coalesce(place_registered, 'No data provided') AS place_registered,
    coalesce(appointment_verification_statement_date, DATE '1970-01-01') AS appointment_verification_statement_date,
    coalesce(appointment_verification_statement_due_on, DATE '1970-01-01') AS appointment_verification_statement_due_on,
    coalesce(etag, 'No data provided') AS etag,
    coalesce(link, 'No data provided') AS link
FROM typed_lines
