"""Sales metrics over time and by reporting dimension."""
