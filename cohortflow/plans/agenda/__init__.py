"""The calendar of demos, presentations and Q&A sessions, and each day's agenda."""
