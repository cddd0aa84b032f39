"""Training corpus preparation: filtering, deduplication, mixing, packing and archiving.

Nothing else in the library depends on this package.
"""
