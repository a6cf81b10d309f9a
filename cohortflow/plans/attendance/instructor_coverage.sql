WITH lines AS (
    SELECT *, count(*) FILTER (is_here) OVER room AS people,
        count(*) FILTER (is_here AND seen_instructor) OVER room AS people_seen
    FROM (SELECT DISTINCT * FROM filled_checklists)
    WINDOW room AS (PARTITION BY session_date, breakout_room)
)
SELECT session_date, count(*) FILTER (is_here) AS present,
    count(*) FILTER (is_here AND seen_instructor IS NOT TRUE) AS present_unseen,
    count(DISTINCT breakout_room) AS rooms,
    count(DISTINCT breakout_room) FILTER (people > 0) AS rooms_occupied,
    count(DISTINCT breakout_room) FILTER (people = 1) AS rooms_alone,
    count(DISTINCT breakout_room) FILTER (people > 0 AND people_seen = 0) AS rooms_unvisited
FROM lines
GROUP BY session_date
