-- uses: event_calendar
WITH typed AS (
    SELECT event_type, c.source_row, row_no, event_ts::DATE AS day, host,
        try_cast(regexp_extract(c.starts, '^(\d{3,4})(\D|$)', 1) AS INT) AS opens,
        try_cast(regexp_extract(c.ends, '^(\d{3,4})(\D|$)', 1) AS INT) AS closes
    FROM event_calendar c
    JOIN agenda_rows r ON r.source_row = c.source_row
        AND tab = if(event_type = 'Q&A', event_type, event_type || 's')
),
events AS (
    SELECT * REPLACE (
        opens // 100 * 60 + opens % 100 AS opens, closes // 100 * 60 + closes % 100 AS closes
    )
    FROM typed
    WHERE opens < closes AND closes < 2400 AND opens % 100 < 60 AND closes % 100 < 60
)
SELECT a.event_type AS type_a, a.source_row AS row_a, b.event_type AS type_b, b.source_row AS row_b,
    a.day, least(a.closes, b.closes) - greatest(a.opens, b.opens) AS overlap_minutes,
    a.event_type <> 'Presentation' AND b.event_type <> 'Presentation' AS same_room,
    coalesce(nullif(a.host, '') = b.host, false) AS same_host
FROM events a JOIN events b ON a.day = b.day AND a.row_no < b.row_no
WHERE overlap_minutes > 0 AND (same_room OR same_host)
