"""Attendance analysis from past session checklists, which identify people only by email."""
