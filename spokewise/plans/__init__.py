"""Bike-share and campus queries.

Each module offers DataFrame-level functions (take DataFrames, return a DataFrame, no
action) and ``(spark, data_dir)`` jobs that read the stored tables and call them.
"""
