"""Sources and sinks: declared table schemas, delimited and text scans, archives, TSV output."""
