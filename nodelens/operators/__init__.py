"""DataFrame transformations with no I/O, shared by the batch and streaming jobs."""
