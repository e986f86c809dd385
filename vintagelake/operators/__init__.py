"""Generic DataFrame operators, independent of series, manifests or any other specific table."""
