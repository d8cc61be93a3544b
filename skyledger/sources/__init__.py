"""Data sources and sinks: input files, stored tables and published pages."""
