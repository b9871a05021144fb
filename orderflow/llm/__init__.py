"""Operators for preparing large text corpora for language-model training.

Each module holds one operator that works on DataFrames, and the job that
applies it to a folder of Parquet tables.
"""
