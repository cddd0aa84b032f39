"""Data quality audits that report which feed records the jobs skip, drop or double-count, and why."""
