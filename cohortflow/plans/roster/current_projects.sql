SELECT user_id, max(p.name) AS project_name
FROM user_projects e JOIN projects p ON p.id = e.project_id
WHERE e.active AND p.name IS NOT NULL
GROUP BY user_id
