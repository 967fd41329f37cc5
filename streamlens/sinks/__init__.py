"""Delivery of results: files, key-value hashes, search documents, databases, topics.

Each sink is split into a payload step (a DataFrame with exactly what will be
written, testable on its own) and a thin transport that writes partitions
through a client the caller supplies, so no executor needs a driver-side
connection and replays overwrite rather than duplicate.
"""
