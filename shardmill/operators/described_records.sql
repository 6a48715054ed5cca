-- The stored records, flat, with typed dates and the register's vocabulary.
-- uses: flatten_records, readable_dates
WITH typed AS (
    SELECT
        *,
        self AS link,
        ceased_on IS NULL AND ceased IS NOT TRUE AS active,
        (SELECT day FROM readable_dates WHERE text = notified_on) AS notified_day,
        (SELECT day FROM readable_dates WHERE text = ceased_on) AS ceased_day,
        (SELECT day FROM readable_dates WHERE text = identity_verified_on) AS verified_day,
        (SELECT day FROM readable_dates WHERE text = appointment_verification_statement_date) AS stated_day,
        (SELECT day FROM readable_dates WHERE text = appointment_verification_statement_due_on) AS due_day,
        nullif(upper(replace(registration_number, ' ', '')), '') AS compact_number,
        nullif(upper(replace(postal_code, ' ', '')), '') AS compact_postal_code
    FROM flatten_records
)
SELECT
    *,
    coalesce(kind, 'No data provided') AS kind_or_default,
    notified_day IS NOT NULL AND (active OR ceased_day > notified_day) AS has_spell,
    CASE WHEN kind = 'individual' THEN
        nullif(lower(trim(surname, ' ')), '') || '|' || nullif(lower(trim(forename, ' ')), '')
        || '|' || year || '|' || month
    END AS person_key,
    CASE WHEN kind = 'corporate' THEN repeat('0', 8 - length(compact_number)) || compact_number END AS parent_number,
    list_max([
        try_cast(regexp_extract(nature, '^shares-(25-to-50|50-to-75|75-to-100)', 1)[:2] AS INTEGER)
        FOR nature IN natures_of_control
    ]) AS share_floor
FROM typed
