"""Staff reports: student progress, the attendance checklist and roster totals."""
