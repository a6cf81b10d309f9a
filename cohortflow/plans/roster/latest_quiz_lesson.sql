SELECT q.user_id, q.quiz_id, q.attempt_idx, q.submitted_at,
    l.name AS lesson_name, l.idx AS lesson_idx
FROM quiz_scores q LEFT JOIN lessons l USING (quiz_id)
WHERE q.user_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY q.user_id
    ORDER BY q.submitted_at DESC NULLS FIRST, q.attempt_idx DESC NULLS LAST, q.quiz_id DESC,
        l.idx NULLS FIRST, l.name DESC NULLS LAST
) = 1
