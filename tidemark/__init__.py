"""tidemark: a Spark-native warehouse for hourly archives of code-hosting activity events.

The package loads hourly NDJSON archive files into a raw event store (incrementally,
idempotently, with bad lines quarantined and every file recorded in a manifest),
builds a star schema of users, repositories, event types and hours, and answers
analytical questions over it.  Everything is expressed as Spark DataFrame plans.
"""

__version__ = "0.1.0"
