SELECT DISTINCT * REPLACE (lower(trim(email, ' ')) AS email, coalesce(is_here, false) AS is_here)
FROM filled_checklists
WHERE contains(email, '@')
