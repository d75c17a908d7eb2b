"""Jobs that prepare text corpora for training language models.

Every job reads a table of documents (or pages, or vectors) whole, runs on
Spark from scan to result and keeps what it stages in the cluster's shared
checkpoint folder.
"""
