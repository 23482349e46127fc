"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames; ``queries`` applies them to a
folder of tables, and ``corpus_pipeline.py`` chains several of them.

Every operator takes the names of the columns it reads and ignores all other
columns, treats a NULL text as empty unless its docstring says otherwise, passes
NULL ids through, and returns an empty table of the declared columns for an
empty input.
"""
