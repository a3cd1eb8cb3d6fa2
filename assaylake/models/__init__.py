"""Models trained on data lake tables and evaluated on held-out data."""
