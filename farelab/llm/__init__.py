"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a documents or pages table, usable on any
DataFrame with the named columns, and a thin job of ``(spark, tables_dir)``
that applies it to the whole table. Nothing else in the library imports this
subpackage.
"""
