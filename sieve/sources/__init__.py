"""Sources and sinks: Parquet table folders, CSV exports, SQLite databases, staging."""
