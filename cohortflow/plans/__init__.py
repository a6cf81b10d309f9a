"""Batch jobs for the course, with one package per domain.

In each package, ``jobs`` contains the entry points, which take ``(spark, source)`` and handle I/O.
The other modules transform DataFrames. An ``.sql`` file defines the job of the same name.
"""
