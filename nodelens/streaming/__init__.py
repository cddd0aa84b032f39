"""Structured Streaming jobs that incrementally update logs and tables as files arrive.

Every job takes a streaming DataFrame, a target and a checkpoint directory. With ``every=None`` it processes
all available data and stops; with a trigger interval such as ``"1 minute"`` it runs until it is stopped.
Jobs resume from their checkpoints without data loss or duplicates. Each target is owned by one stream
and its checkpoint, and must not be shared with the batch jobs. Read its tables with ``read_table`` or
``run_sql``, which merge the micro-batch outputs on read.
"""
