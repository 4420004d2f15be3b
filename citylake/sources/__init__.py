"""Sources and sinks: feed tables, fetched landing files and bronze CSV."""
