-- uses: latest_quiz_lesson
SELECT user_id, quiz_id, attempt_idx, submitted_at FROM latest_quiz_lesson
