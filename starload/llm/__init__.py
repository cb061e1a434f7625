"""Operators that turn a table of documents into training data for language models.

Spark handles partitioning and shuffles; tasks operate on NumPy and Arrow arrays. A task holds a few
megabytes of text in memory at a time, or a single document if that is larger.

All operators treat null text as empty and duplicate rows as separate documents, and return an empty
result for empty input. Other columns are passed through, except that an output column replaces any
input column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
