"""Analytics on learner progress through tasks and quizzes over time."""
