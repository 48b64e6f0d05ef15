"""Scheduled per-tenant jobs: full and partial refreshes, incremental merges and SQL queries."""
