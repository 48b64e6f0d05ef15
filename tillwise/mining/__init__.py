"""Market basket analysis and sequential pattern mining over the full purchase history."""
