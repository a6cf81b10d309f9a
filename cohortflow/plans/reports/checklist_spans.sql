-- uses: room_assignments
WITH lines AS (
    SELECT *, 1 + row_number() OVER (ORDER BY room) AS row_no,
        count(DISTINCT project_name) OVER (PARTITION BY room) > 1
            AND project_name = max(project_name) OVER (PARTITION BY room) AS is_guest
    FROM room_assignments
),
rooms AS (
    SELECT room, group_name, min(row_no) AS first_row, max(row_no) AS last_row,
        count(*) FILTER (is_guest) AS mixed_rows
    FROM lines
    GROUP BY room, group_name
)
SELECT *, (min(first_row) OVER same_group + sum(mixed_rows) OVER same_group)::BIGINT
        AS label_first_row,
    max(last_row) OVER same_group AS label_last_row
FROM rooms
WINDOW same_group AS (PARTITION BY group_name)
