"""Sources and sinks: Parquet tables, CSV export folders, versioned table publishing."""
