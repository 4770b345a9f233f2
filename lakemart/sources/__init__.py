"""Readers and writers: raw exports, CSV landing files, the table store, JDBC."""
