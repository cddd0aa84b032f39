"""Spark jobs for Ethereum node telemetry: transaction pool snapshots, trace logs and memory logs."""

__version__ = "0.1.0"
