-- uses: latest_entries
SELECT
    link, company_number, name,
    due_day AS due_on,
    stated_day AS stated_on,
    if(stated_day IS NULL, 'missing', 'late') AS status,
    (coalesce(stated_day, snapshot_date) - due_day)::INTEGER AS days_late
FROM latest_entries
WHERE active AND due_day < snapshot_date AND days_late > 0
