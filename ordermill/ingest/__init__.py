"""Ingest order messages into the hot table of raw orders, and publish orders as messages."""
