-- uses: event_calendar, event_descriptions
WITH days AS (
    SELECT event_ts::DATE AS day FROM event_calendar WHERE event_ts IS NOT NULL
    UNION
    SELECT DATE '2024-01-16'
),
items AS (
    SELECT day, starts, ends, name AS label, 0 AS origin, source_row AS place
    FROM days JOIN agenda_rows ON tab = 'Recurring'
    UNION ALL
    SELECT event_ts::DATE, starts, ends, label, 1, row_no
    FROM event_calendar c
    JOIN event_descriptions d ON d.source_row = c.source_row AND starts_with(tab, event_type)
),
lines AS (
    SELECT day, count(origin) AS items, coalesce(string_agg(
        concat('- ', starts, '-', ends, ': ', label, chr(10)), ''
        ORDER BY coalesce(starts, ''), coalesce(ends, ''), origin, place
    ) FILTER (origin IS NOT NULL), '') AS item_lines
    FROM days LEFT JOIN items USING (day)
    GROUP BY day
)
SELECT *, [
    'On the programme:', 'This is how the day runs:', 'Coming up:', 'The day at a glance:',
    'Our timetable:', 'What lies ahead:'
][('0x' || md5(day || ':intro')[:8])::BIGINT % 6 + 1] || chr(10) || item_lines || chr(10) AS agenda
FROM lines
