"""Structured Streaming jobs that update tables incrementally as files arrive.

These jobs accept arbitrarily late data, so a state store could never evict a key. They keep their state in the
target table instead, merging each micro-batch at a cost that scales with the batch size.
"""
