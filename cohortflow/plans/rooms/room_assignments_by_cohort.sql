-- uses: student_roster
WITH grouped AS (
    SELECT *,
        CASE start_date
            WHEN 'June 23' THEN 'Amber' WHEN 'July 23' THEN 'Blue' WHEN 'August 23' THEN 'Coral'
            ELSE coalesce(start_date, '---')
        END AS group_name
    FROM student_roster
),
ordered AS (
    SELECT *, row_number() OVER (
        PARTITION BY group_name
        ORDER BY project_idx DESC, milestone_idx DESC, task_idx DESC, lesson_idx DESC, user_id
    ) - 1 AS place
    FROM grouped
),
cut AS (
    SELECT *,
        place // 3 - (place >= 3 AND count(*) OVER (PARTITION BY group_name, place // 3) = 1)::INT
            AS piece
    FROM ordered
)
SELECT user_id, project_name, group_name,
    3 + dense_rank() OVER (ORDER BY group_name, piece) AS room,
    row_number() OVER (PARTITION BY group_name, piece ORDER BY place)::INT AS seat
FROM cut
