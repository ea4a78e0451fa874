"""Preparation of text corpora and vectors for language-model training.

Each module holds one operator over DataFrames of documents or vectors;
``queries`` applies them to a folder of tables.  Operators take and return
DataFrames, keep no state on one machine, and cut long plans with tables
written to the folder that ``spark.checkpoint.dir`` names.
"""
