"""Full load of the `movies` and `ratings` tables from the three sources."""
