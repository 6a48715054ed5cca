-- Every line with its verdict and the names of its unreadable dates.
-- uses: json_lines
WITH expected AS (
    SELECT parent || '.' || unnest(string_split(names, ' ')) AS path, wanted
    FROM (VALUES
        ('$', 'company_number', 'text'),
        ('$', 'data', 'object'),
        ('$.data', 'name kind etag country_of_residence nationality', 'text'),
        ('$.data', 'ceased', 'flag'),
        ('$.data', 'ceased_on notified_on', 'date'),
        ('$.data', 'natures_of_control', 'list'),
        ('$.data', 'name_elements date_of_birth address identification verification_details links', 'object'),
        ('$.data.name_elements', 'title forename surname', 'text'),
        ('$.data.date_of_birth', 'month year', 'integer'),
        ('$.data.address', 'premises address_line_1 address_line_2 locality postal_code country', 'text'),
        ('$.data.identification', 'registration_number country_registered place_registered', 'text'),
        ('$.data.identification', 'legal_authority legal_form', 'text'),
        ('$.data.verification_details', 'appointment_verification_statement_date', 'date'),
        ('$.data.verification_details', 'appointment_verification_statement_due_on', 'date'),
        ('$.data.verification_details', 'anti_money_laundering_supervisory_bodies', 'list'),
        ('$.data.links', 'self', 'text')
    ) AS fields (parent, names, wanted)
),
found AS (
    SELECT line_id, path, wanted, json_extract(document, path) AS value, json_type(value) AS type, value ->> '$' AS text
    FROM json_lines, expected
),
faults AS (
    SELECT
        line_id,
        NOT bool_and(CASE wanted
            WHEN 'object' THEN type = 'OBJECT'
            WHEN 'flag' THEN type = 'BOOLEAN'
            WHEN 'integer' THEN type IN ('BIGINT', 'UBIGINT') AND try_cast(text AS INTEGER) IS NOT NULL
            WHEN 'list' THEN type = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(value, '$[*]'))
            ELSE type = 'VARCHAR'
        END) AS wrong_type,
        count_if(path IN ('$.company_number', '$.data')) AS required,
        string_agg(split_part(path, '.', -1), ',' ORDER BY split_part(path, '.', -1)) FILTER (
            wanted = 'date'
            AND (NOT regexp_full_match(text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') OR try_cast(text AS DATE) IS NULL)
        ) AS bad_fields
    FROM found
    WHERE type != 'NULL'
    GROUP BY line_id
)
SELECT
    json_lines.*,
    bad_fields,
    CASE
        WHEN line_text = '' THEN 'blank'
        WHEN document IS NULL THEN 'malformed'
        WHEN json_type(document) != 'OBJECT' OR wrong_type THEN 'wrong_type'
        WHEN coalesce(required, 0) < 2 THEN 'missing_required'
        WHEN bad_fields IS NOT NULL THEN 'bad_date'
        ELSE 'valid'
    END AS verdict
FROM json_lines LEFT JOIN faults USING (line_id)
