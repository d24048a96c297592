"""Operators that prepare text corpora for language-model training.

Every module holds one operator on DataFrames and, at its end, the job that
applies it to a folder of Parquet tables. Nothing outside this package
imports it.
"""

from admitlake.functions.shipping import ship_by_value

ship_by_value(__name__)
