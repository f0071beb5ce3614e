"""Sources and sinks: raw feeds in, typed Parquet tables out."""
