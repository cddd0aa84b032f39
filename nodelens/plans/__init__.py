"""Batch jobs. Each reads a feed, applies the operators and writes its tables or logs."""
