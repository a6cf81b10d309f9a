-- uses: daily_agenda
SELECT day, 'Hey team, this is what users will be doing today:' AS header, item_lines,
    'Please, make sure to open the checklist before the meetup starts!' AS reminder,
    header || chr(10) || agenda || chr(10) || chr(10) || reminder AS message
FROM daily_agenda
WHERE day = DATE '2024-01-16'
