SELECT p.id AS project_id, p.name AS project,
    m.id AS milestone_id, m.name AS milestone, m.idx AS milestone_idx,
    m.duration AS milestone_duration,
    t.id AS task_id, t.name AS task, t.idx AS task_idx,
    list_position(['Maze', 'Beacon', 'Harbour', 'Regatta', 'Lantern'], p.name) - 1 AS project_idx,
    row_number() OVER (ORDER BY project_idx, p.name, m.idx, t.idx, t.id) AS course_no,
    row_number() OVER (PARTITION BY p.id ORDER BY m.idx, t.idx, t.id)::INT AS step_no,
    row_number() OVER (PARTITION BY m.id ORDER BY t.idx DESC NULLS FIRST, t.id DESC) = 1 AS closes
FROM project_tasks t
JOIN project_milestones m ON m.id = t.milestone_id
JOIN projects p ON p.id = m.project_id
