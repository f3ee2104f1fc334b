"""Preparation of text corpora for language-model training.

Each module holds one operation: an operator that takes and returns DataFrames,
and a job of ``(spark, data_dir)`` that applies it to a whole table.
"""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions with them, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
