"""Source data quality checks, cross-table reconciliation and correction handling."""
