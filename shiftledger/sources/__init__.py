"""Data sources and sinks: workbooks, stored tables and published extracts."""
