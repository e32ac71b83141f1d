"""Data sources and sinks: tables, CSV, topics, receivers and shared folders."""
