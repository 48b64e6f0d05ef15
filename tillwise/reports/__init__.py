"""Revenue, member and product reports that supplement the standard daily tables."""
