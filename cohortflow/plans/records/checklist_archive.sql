SELECT session_date, strftime(session_date, '%-d-%-m-%Y') AS label, count(*) AS archived_rows,
    count(*) FILTER (is_here) AS present, count(*) FILTER (is_here IS NULL) AS unmarked,
    count(nullif(comment_text, '')) AS comments,
    coalesce(sum(length(comment_text)), 0)::BIGINT AS comment_chars
FROM (SELECT DISTINCT * FROM filled_checklists)
GROUP BY session_date
