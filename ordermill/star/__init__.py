"""The star schema: loading, repairing, validating and querying facts and dimensions."""
