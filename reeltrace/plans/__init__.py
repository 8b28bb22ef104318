"""Audit queries over the fleet's tables.

Each consists of a DataFrame transformation and a ``(spark, data_dir)`` entry point that applies it to a data folder.
"""
