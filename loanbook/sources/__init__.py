"""Sources and sinks: raw tables, delivered CSV lines and the versioned table store."""
