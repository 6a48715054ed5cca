-- uses: flatten_records
WITH by_nature AS (
    SELECT * REPLACE (unnest(if(len(natures_of_control) > 0, natures_of_control, [NULL])) AS natures_of_control)
    FROM flatten_records
),
by_body AS (
    SELECT * REPLACE (
        unnest(if(len(anti_money_laundering_supervisory_bodies) > 0, anti_money_laundering_supervisory_bodies, [NULL]))
        AS anti_money_laundering_supervisory_bodies
    )
    FROM by_nature
)
SELECT * REPLACE (unnest(if(len(exemptions) > 0, exemptions, [NULL])) AS exemptions) FROM by_body
