"""Operators that prepare text, vectors and pages for training language models.

Every operator takes and returns DataFrames and reads whole tables. ``queries`` applies each of
them to a folder of input tables.
"""
