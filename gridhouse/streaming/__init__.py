"""Structured Streaming jobs that incrementally update warehouse tables as files arrive.

Corrections and late data can arrive weeks after a reading, so no watermark could bound the state
without dropping records. The stored tables serve as the state instead: each micro-batch is merged
into the partitions it affects.
"""
