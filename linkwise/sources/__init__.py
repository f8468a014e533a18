"""Readers and writers: tables, delivered text files, prediction outputs."""
