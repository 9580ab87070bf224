"""Predefined jobs that run on a directory of feed tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also accept an
``output`` directory, which defaults to a temporary directory that exists for the lifetime of the application.
"""
