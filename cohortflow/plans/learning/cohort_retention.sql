WITH starts AS (
    SELECT user_id, start_date_iso::DATE AS start_day,
        date_trunc('month', start_date_iso)::DATE AS start_month,
        count(*) OVER (PARTITION BY start_month) AS cohort_size
    FROM students
),
activity AS (
    SELECT user_id, landed_at::DATE AS day FROM quiz_scores
    UNION
    SELECT user_id, timestamp_completed::DATE FROM project_tasks_complete
)
SELECT start_month, ((day - start_day) // 7)::INT AS week_no, cohort_size,
    count(DISTINCT user_id) AS active_students, active_students / cohort_size AS retention
FROM starts JOIN activity USING (user_id)
WHERE day >= start_day
GROUP BY start_month, week_no, cohort_size
