-- uses: identified_lines
SELECT email, count(DISTINCT session_date) - 1 AS earlier_evenings,
    bool_or(is_here AND session_date = DATE '2024-01-15') AS came
FROM identified_lines
WHERE session_date <= DATE '2024-01-15'
GROUP BY email
HAVING max(session_date) = DATE '2024-01-15'
