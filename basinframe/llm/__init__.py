"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames with its own options and full
outputs; ``queries`` applies them to whole stored tables, and the stages of
``corpus_pipeline.py`` chain them over a corpus.
"""
