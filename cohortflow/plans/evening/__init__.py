"""End-to-end job that prepares an evening session."""
