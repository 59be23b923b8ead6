"""Sources and sinks: CSV export texts, headed CSV files, landing and incremental ingest."""
