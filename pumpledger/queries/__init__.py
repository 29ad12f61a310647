"""Predefined queries over an archive directory. Each is a function of ``(spark, data_dir)``.

Queries that write tables store them in shared scratch space for the lifetime of the application.
For persistent tables, use ``pumpledger.refresh`` or the jobs in ``pumpledger.streaming``.
"""
