"""Sources and sinks: typed table scans, statement files, and idempotent writers."""
