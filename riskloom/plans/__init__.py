"""The lender's jobs and reports.

Functions that take ``(spark, folder)`` read the source tables in that folder and return a
DataFrame. Each ``*_sql`` module contains DuckDB reference queries for the corresponding Spark module.
"""
