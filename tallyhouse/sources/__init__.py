"""Sources and sinks: delivered files, Parquet tables, the run log, CSV exports and JDBC."""
