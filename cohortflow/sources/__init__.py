"""Readers for Parquet folders, databases, CSV snapshots, sheet tabs, YAML and chat exports."""
