"""Schemas, readers and read-time validation for a tenant's raw tables."""
