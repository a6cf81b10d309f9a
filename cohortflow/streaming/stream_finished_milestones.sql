SELECT user_id, m.id AS milestone_id, m.project_id, count(DISTINCT task_id) AS tasks
FROM project_tasks_complete
JOIN project_tasks t ON t.id = task_id
JOIN project_milestones m ON m.id = t.milestone_id
GROUP BY user_id, m.id, m.project_id
HAVING count(DISTINCT task_id) = (SELECT count(*) FROM project_tasks o WHERE o.milestone_id = m.id)
