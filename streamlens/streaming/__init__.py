"""Structured Streaming forms of the keyed jobs.

Sources are file folders (or a topic) read with fixed schemas; state lives in
Spark's checkpointed state store (``transformWithStateInPandas``) or in
versioned tables written per micro-batch id, so a replayed batch rewrites
the same output instead of adding to it.
"""
