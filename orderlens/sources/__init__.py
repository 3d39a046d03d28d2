"""Sources and sinks: table reads, CSV export parsing, the stored fact."""
