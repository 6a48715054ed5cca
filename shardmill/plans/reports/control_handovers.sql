-- uses: latest_entries
SELECT
    leaver.link,
    leaver.company_number,
    leaver.ceased_day AS ceased_on,
    successor.link AS successor_link,
    successor.kind AS successor_kind,
    successor.notified_day AS successor_notified_on,
    (successor.notified_day - leaver.ceased_day)::INTEGER AS wait_days
FROM latest_entries AS leaver
LEFT JOIN latest_entries AS successor
    ON successor.company_number = leaver.company_number
    AND successor.link != leaver.link
    AND successor.notified_day BETWEEN leaver.ceased_day AND leaver.ceased_day + 30
WHERE leaver.company_number IS NOT NULL AND leaver.ceased_day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY leaver.link ORDER BY successor.notified_day, successor.link) = 1
