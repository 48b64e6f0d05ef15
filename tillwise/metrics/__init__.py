"""Standard revenue, member and product tables published by each refresh."""
