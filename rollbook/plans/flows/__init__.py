"""Year-over-year student flows between classes and schools."""
