-- uses: event_calendar
WITH days AS (SELECT DATE '2024-01-15' + n::INT AS day FROM range(7) week (n)),
items AS (
    SELECT day, starts, ends, name AS label, 0 AS origin, source_row AS place
    FROM days JOIN agenda_rows ON tab = 'Recurring'
    UNION ALL
    SELECT event_ts::DATE, r.starts, r.ends,
        CASE tab
            WHEN 'Demos' THEN concat(
                'Demo hosted by ', host, ': ', r.name, '. ', host, ' will show you ', description,
                '. The demo will be hosted in room 2. Difficulty: ', r.difficulty
            )
            ELSE concat(r.name, ' hosted by ', host, '. ', host, ' will ', description)
        END,
        1, row_no
    FROM event_calendar c
    JOIN agenda_rows r ON r.source_row = c.source_row AND tab = event_type || 's'
)
SELECT day, count(origin) AS items, coalesce(string_agg(
    concat('- ', starts, '-', ends, ': ', label, chr(10)), ''
    ORDER BY coalesce(starts, ''), coalesce(ends, ''), origin, place
) FILTER (origin IS NOT NULL), '') AS item_lines
FROM days LEFT JOIN items USING (day)
GROUP BY day
