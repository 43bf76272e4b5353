"""Preparing text corpora for language-model training: archives, filters, deduplication, tokens, sequences.

Each module holds one operator on DataFrames; ``jobs`` applies them to a folder of
landed corpus tables.
"""

import sys

from pyspark import cloudpickle

# Task-side code is shipped by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
