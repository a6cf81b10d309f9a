WITH page AS (
    SELECT *, 1 + row_number() OVER (ORDER BY session_date, breakout_room, sheet_row) AS page_row
    FROM (SELECT DISTINCT * FROM filled_checklists)
)
SELECT min(page_row) AS first_row, max(page_row) AS last_row, session_date, breakout_room,
    count(*) AS rows_added, 1 AS first_column, 8 AS last_column
FROM page
GROUP BY session_date, breakout_room
