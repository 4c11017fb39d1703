"""Data sources and sinks: message topics, stored tables and shared directories."""
