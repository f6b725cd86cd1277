"""Data sources and sinks: message logs, tables and input directories."""
