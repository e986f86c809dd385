"""Models trained on the observations and evaluated on held-out data."""
