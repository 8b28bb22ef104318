"""Ingestion of server dumps, delivered as loose files or ZIP archives."""
