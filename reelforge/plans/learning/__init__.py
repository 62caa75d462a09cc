"""Jobs that train models to predict missing values, each evaluated on held-out data."""
