"""Structured Streaming jobs that incrementally update warehouse tables from the order topic."""
