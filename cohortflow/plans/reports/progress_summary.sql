-- uses: student_roster, recipient_status
WITH people AS (
    SELECT project_name, coalesce(start_date, '---') AS cohort, progress_status, delivery_status
    FROM student_roster JOIN recipient_status USING (user_id)
)
SELECT project_name, cohort, progress_status, count(*) AS students,
    count(*) FILTER (delivery_status = 'send') AS reachable
FROM people
GROUP BY CUBE (project_name, cohort, progress_status)
