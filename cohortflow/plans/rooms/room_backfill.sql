-- uses: daily_furthest_tasks
WITH last_lessons AS (
    SELECT as_of, user_id, l.idx AS lesson_idx
    FROM daily_members JOIN quiz_scores USING (user_id) LEFT JOIN lessons l USING (quiz_id)
    WHERE landed_at IS NULL OR landed_at < as_of
    QUALIFY row_number() OVER (
        PARTITION BY as_of, user_id
        ORDER BY submitted_at DESC NULLS FIRST, attempt_idx DESC, quiz_id DESC, l.idx NULLS FIRST
    ) = 1
),
grouped AS (
    SELECT *, if(
        project_name = 'Maze' AND count(*) OVER (PARTITION BY as_of, project_name) < 4,
        'Beacon', project_name
    ) AS group_name
    FROM daily_members
    LEFT JOIN daily_furthest_tasks USING (as_of, user_id)
    LEFT JOIN last_lessons USING (as_of, user_id)
    WHERE as_of <= DATE '2024-01-11'
),
ordered AS (
    SELECT *, row_number() OVER (
        PARTITION BY as_of, group_name
        ORDER BY project_idx DESC, milestone_idx DESC, task_idx DESC, lesson_idx DESC, user_id
    ) - 1 AS place
    FROM grouped
),
cut AS (
    SELECT *, place // 4 - (
        place >= 4 AND count(*) OVER (PARTITION BY as_of, group_name, place // 4) < 3
    )::INT AS piece
    FROM ordered
)
SELECT as_of, user_id, group_name,
    3 + dense_rank() OVER (PARTITION BY as_of ORDER BY group_name, piece) AS room,
    row_number() OVER (PARTITION BY as_of, group_name, piece ORDER BY place)::INT AS seat
FROM cut
