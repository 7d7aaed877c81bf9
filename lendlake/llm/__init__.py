"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer `doc_id` and a `text`. All operators treat null text as empty, process texts in full
regardless of length, and split words on ASCII whitespace (space and control characters 9 to 13). Operators that add
columns overwrite input columns of the same name and pass all others through.

Nothing else in lendlake imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need the third-party libraries installed but not lendlake.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
