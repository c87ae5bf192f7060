"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames. Texts are handled in Arrow batches on the executors;
joins, grouping and shuffles are Spark's.
"""
