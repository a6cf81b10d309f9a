"""The session roster: active students and their current progress."""
