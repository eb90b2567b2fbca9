"""Sources and sinks: raw extracts, CSV landing files and stored tables."""
