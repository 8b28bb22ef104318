"""Batch jobs that publish reports and keep stored tables up to date.

Each job writes to its ``output`` folder, which defaults to a scratch folder kept for the lifetime of the application.
"""
