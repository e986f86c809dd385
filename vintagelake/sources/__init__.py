"""Sources and sinks: input tables, stored tables, raw files and their formats."""
