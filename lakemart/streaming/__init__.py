"""Structured Streaming versions of the ingest and cleaning steps.

Every query keeps its progress in a caller-named checkpoint folder, so a
stopped job resumes where it left off and sinks receive each row once.
Queries are started with ``trigger(availableNow=True)`` by default: they
process what has arrived and stop, which suits scheduled runs; pass
``continuous=True`` for an always-on query.
"""
