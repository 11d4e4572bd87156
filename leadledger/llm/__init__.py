"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames and a job of (spark, data_dir)
that runs it over a whole table.  Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the workers whole, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
