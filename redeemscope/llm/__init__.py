"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its general interface and a job that reads
a folder of tables and applies the operator to the whole table.
"""
