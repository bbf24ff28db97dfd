"""Sources and sinks: typed tables, text-line readers, ingest with quarantine."""
