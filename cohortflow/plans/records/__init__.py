"""Incrementally maintained records: scores, verifications, archives and chat history."""
