"""postflow: Spark jobs for tracked social posts.

Posts are tracked by keyword, published to a topic as JSON, read back,
validated, parsed, scored against word lists and delivered to queryable
tables and SQL databases, in batch or as a stream.
"""

__version__ = "0.1.0"
