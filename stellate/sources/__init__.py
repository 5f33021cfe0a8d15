"""Sources and sinks: reading raw inputs, the stored warehouse, file-system access."""
