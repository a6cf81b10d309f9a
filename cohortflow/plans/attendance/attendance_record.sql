-- uses: identified_lines
WITH evenings AS (
    SELECT email, session_date, bool_or(is_here) AS came FROM identified_lines GROUP BY ALL
),
people AS (
    SELECT email, count(*) AS evenings_listed, count(*) FILTER (came) AS evenings_present,
        max(session_date) FILTER (came) AS last_present,
        string_split(string_agg(if(came, ' ', 'x'), '' ORDER BY session_date), ' ') AS absences
    FROM evenings
    GROUP BY email
)
SELECT email, evenings_listed, evenings_present,
    evenings_present / evenings_listed AS attendance_rate,
    length(list_max(absences)) AS longest_absence, length(absences[-1]) AS current_absence,
    last_present
FROM people
