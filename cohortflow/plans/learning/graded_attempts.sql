SELECT DISTINCT *,
    CASE
        WHEN isfinite(max_score) AND max_score > 0 AND score BETWEEN 0 AND max_score
        THEN score / max_score
    END AS share
FROM quiz_scores
WHERE user_id IS NOT NULL
