-- uses: described_records
WITH typed AS (
    SELECT
        record_id,
        notified_day,
        ceased_day,
        verified_day,
        (SELECT day FROM readable_dates WHERE text = appointment_verification_start_on) AS start_day,
        (SELECT day FROM readable_dates WHERE text = appointment_verification_end_on) AS end_day,
        stated_day,
        due_day,
        try_cast(month AS TINYINT) AS birth_month,
        try_cast(year AS SMALLINT) AS birth_year,
        try_cast(year AS TINYINT) AS birth_year_8bit,
        list_count([month, year]) + list_count([
            notified_on, ceased_on, identity_verified_on, appointment_verification_start_on,
            appointment_verification_end_on, appointment_verification_statement_date,
            appointment_verification_statement_due_on
        ]) AS filed
    FROM described_records
)
SELECT
    record_id,
    notified_day AS notified_on,
    ceased_day AS ceased_on,
    verified_day AS identity_verified_on,
    start_day AS appointment_verification_start_on,
    end_day AS appointment_verification_end_on,
    stated_day AS appointment_verification_statement_date,
    due_day AS appointment_verification_statement_due_on,
    birth_month, birth_year, birth_year_8bit,
    (
        filed - list_count([birth_month, birth_year])
        - list_count([notified_day, ceased_day, verified_day, start_day, end_day, stated_day, due_day])
    )::INTEGER AS lost_values
FROM typed
