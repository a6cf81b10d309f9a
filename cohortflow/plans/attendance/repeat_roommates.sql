-- uses: identified_lines
SELECT a.email AS email_a, b.email AS email_b, count(DISTINCT session_date) AS evenings_shared,
    count(DISTINCT session_date) FILTER (a.is_here AND b.is_here) AS evenings_met,
    max(session_date) AS last_shared
FROM identified_lines a JOIN identified_lines b USING (session_date, breakout_room)
WHERE a.email < b.email
GROUP BY a.email, b.email
HAVING evenings_shared >= 2
