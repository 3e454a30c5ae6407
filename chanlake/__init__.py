"""chanlake: a PySpark ELT engine for public-channel message data.

Messages scraped from public channels land as one JSON array per channel and
day. chanlake validates and loads them idempotently into a raw table, runs an
object detector over the attached photos as a distributed job, builds a star
schema (channel and date dimensions, message and detection facts), checks data
quality, and answers product, activity and keyword-search reports. Every step
is a DataFrame function; Spark plans, partitions and shuffles the work.
"""

__version__ = "0.1.0"
