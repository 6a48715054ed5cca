-- uses: flatten_records, readable_dates
WITH elements AS (
    SELECT record_id, 'natures_of_control' AS list_name, position, element
    FROM flatten_records, unnest(natures_of_control) WITH ORDINALITY AS listed (element, position)
    UNION ALL BY NAME
    SELECT record_id, 'anti_money_laundering_supervisory_bodies' AS list_name, position, element
    FROM flatten_records, unnest(anti_money_laundering_supervisory_bodies) WITH ORDINALITY AS listed (element, position)
    UNION ALL BY NAME
    SELECT record_id, 'exemptions' AS list_name, position, exemption
    FROM flatten_records, unnest(exemptions) WITH ORDINALITY AS listed (exemption, position)
)
SELECT
    record_id, list_name, position::INTEGER AS position, element,
    (SELECT day FROM readable_dates WHERE text = exemption.exempt_from) AS exempt_from,
    (SELECT day FROM readable_dates WHERE text = exemption.exempt_to) AS exempt_to
FROM elements
