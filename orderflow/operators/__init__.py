"""Operators: grouping, merging, joining and profiling jobs over the landing zone."""
