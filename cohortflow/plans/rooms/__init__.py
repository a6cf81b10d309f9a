"""Breakout rooms: small numbered groups of students with similar progress."""
