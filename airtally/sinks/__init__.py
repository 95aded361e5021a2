"""Output sinks: Parquet tables, keyed serving tables, text files and reports."""
