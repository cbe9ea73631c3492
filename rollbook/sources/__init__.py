"""Data I/O: declared schemas, Parquet and JDBC sources, and table sinks."""
