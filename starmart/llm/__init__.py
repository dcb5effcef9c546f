"""Operators that prepare text for training language models.

Each module holds one operator: plain functions of DataFrames, and a job of
``(spark, folder)`` that applies it to the folder's tables.
"""
