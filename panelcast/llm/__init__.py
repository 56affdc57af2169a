"""Operators that prepare text corpora for language-model training: archiving, cleaning, deduplication, packing.

Each module holds one operator with its own interface and a ``run_*`` job that applies it to a folder of tables.
"""
