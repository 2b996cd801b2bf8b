"""Structured Streaming jobs that update tables incrementally as files land.

Logs can arrive weeks late and be duplicated after any delay, so no watermark could bound the state without
dropping rows. State is kept per key in Spark's state store, and each micro-batch reads and writes only its
own keys. Results do not depend on arrival order, batch boundaries or restarts.
"""
