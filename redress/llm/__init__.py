"""Preparing text corpora for language-model training.

Every operator takes DataFrames and returns one; ``jobs`` applies them to the
tables of a data folder. Nothing outside this package depends on it.
"""

import sys

from pyspark import cloudpickle

# Task functions travel with their helpers, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules["redress"])
