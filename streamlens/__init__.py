"""streamlens: keyed event analytics on Spark.

Composable ``DataFrame -> DataFrame`` functions for sensor readings and text
lines: parsing and routing, running aggregates, tumbling, hopping, session
and count windows, late-data handling, changelogs, top-k, alerts, word
counts, user-defined functions and delivery to files, topics and databases.
"""

__version__ = "0.1.0"
