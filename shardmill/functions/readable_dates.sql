-- Each text in a date field of the stored records that is a readable date, with that day.
WITH filed AS (
    SELECT DISTINCT unnest(list_concat(
        [
            data.notified_on,
            data.ceased_on,
            data.verification_details.identity_verified_on,
            data.verification_details.appointment_verification_start_on,
            data.verification_details.appointment_verification_end_on,
            data.verification_details.appointment_verification_statement_date,
            data.verification_details.appointment_verification_statement_due_on
        ],
        [e.exempt_from FOR e IN data.exemptions],
        [e.exempt_to FOR e IN data.exemptions]
    )) AS text
    FROM control_records
)
SELECT text, try_cast(text AS DATE) AS day
FROM filed
WHERE regexp_full_match(text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
