"""End-to-end jobs: each reads the stored tables and returns a DataFrame."""
