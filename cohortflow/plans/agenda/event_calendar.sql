WITH events AS (
    SELECT *, trim(event_date, ' ') AS typed,
        CASE
            WHEN regexp_full_match(typed, '\d{4}-\d\d-\d\d') THEN try_strptime(typed, '%Y-%m-%d')
            WHEN regexp_full_match(typed, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN try_strptime(typed, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(typed, '\d\d?/\d\d?/\d{4}') THEN try_strptime(typed, '%m/%d/%Y')
        END AS event_ts
    FROM agenda_rows
    JOIN (
        VALUES ('Demos', 'Demo', 1), ('Presentations', 'Presentation', 2), ('Q&A', 'Q&A', 3)
    ) tabs (tab, event_type, tab_no) USING (tab)
)
SELECT event_type, source_row, row_number() OVER (ORDER BY event_ts, tab_no, source_row) AS row_no,
    event_ts,
    CASE
        WHEN event_ts IS NOT NULL THEN 'ok' WHEN coalesce(typed, '') = '' THEN 'blank' ELSE 'bad'
    END AS date_state,
    coalesce(event_ts::DATE = DATE '2024-01-16', false) AS is_today,
    starts, ends, name, difficulty, project
FROM events
