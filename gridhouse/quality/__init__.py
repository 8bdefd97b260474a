"""Data quality checks for declared source rules and rows that loads would silently drop."""
