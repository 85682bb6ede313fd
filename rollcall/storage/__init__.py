"""Storage for intermediate results and for tables that persist across runs."""
