-- uses: channel_week, daily_agenda
SELECT c.*, split_part(agenda, chr(10), 1) || chr(10) || c.item_lines || chr(10) AS message
FROM channel_week c JOIN daily_agenda USING (day)
WHERE day = DATE '2024-01-16'
