-- uses: daily_members
WITH grouped AS (
    SELECT as_of AS day, if(
        project_name = 'Maze' AND count(*) OVER (PARTITION BY as_of, project_name) < 4,
        'Beacon', project_name
    ) AS group_name
    FROM daily_members
),
sizes AS (
    SELECT day, count(*) AS people, people // 4 + (people < 4 OR people % 4 = 3)::INT AS rooms
    FROM grouped
    GROUP BY day, group_name
)
SELECT day, coalesce(sum(people), 0)::BIGINT AS students, students // 4 + 1 AS code_room,
    4 + coalesce(sum(rooms), 0)::BIGINT AS next_free_room,
    CASE dayname(day) WHEN 'Tuesday' THEN 'office_hours' WHEN 'Thursday' THEN 'code_room' END
        AS notice,
    strftime(day - 1, '%-d-%-m-%Y') AS yesterday_label, epoch(day - 1)::BIGINT AS yesterday_epoch
FROM (SELECT DATE '2024-01-15' + n::INT AS day FROM range(7) week (n)) LEFT JOIN sizes USING (day)
GROUP BY day
