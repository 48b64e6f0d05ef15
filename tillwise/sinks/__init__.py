"""Sinks that publish result tables to a folder, a SQL database or the Spark catalog."""
