"""Sources and sinks: declared schemas, readers, period scans and writers."""
