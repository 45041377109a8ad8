"""Sources and sinks: Parquet tables, CSV folders and raw partner CSV lines."""
