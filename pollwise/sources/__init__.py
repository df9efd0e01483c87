"""Sources and sinks: landed files, lakehouse layers and session-log folders."""
