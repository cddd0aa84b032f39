"""Models trained on the feeds: memory cost, lingering transactions, sender segments, log templates and incidents."""
