"""Preparation of text corpora for language-model training.

One module per job.  Each module has an operator that takes DataFrames and
column names, and one function of (spark, tables_dir) that applies it to the
stored ``documents`` or ``pages`` table.
"""
