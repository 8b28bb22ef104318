"""Readers for fleet tables, dump file folders, ZIP archives and server databases."""
