-- uses: student_roster
WITH grouped AS (
    SELECT *, if(
        project_name = 'Maze' AND count(*) OVER (PARTITION BY project_name) < 4,
        'Beacon', project_name
    ) AS group_name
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
        place // 4 - (place >= 4 AND count(*) OVER (PARTITION BY group_name, place // 4) < 3)::INT
            AS piece
    FROM ordered
)
SELECT user_id, project_name, group_name,
    3 + dense_rank() OVER (ORDER BY group_name, piece) AS room,
    row_number() OVER (PARTITION BY group_name, piece ORDER BY place)::INT AS seat
FROM cut
