"""Readers for log files, shredded JSON lines, feed tables and output tables."""
