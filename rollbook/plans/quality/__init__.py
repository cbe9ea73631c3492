"""Data quality checks on the source tables, to run and follow up before publishing figures."""
