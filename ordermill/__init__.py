"""Batch and streaming order analytics for an online shop, built on Apache Spark."""

__version__ = "0.2.0"
