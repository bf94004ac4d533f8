"""Data sources and sinks: topics, tables, source databases and schema files."""
