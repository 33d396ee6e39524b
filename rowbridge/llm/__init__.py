"""Preparation of text corpora for language-model training, as Spark jobs.

Every operator takes and returns DataFrames.  Text is examined in Arrow batches
inside Spark tasks with vectorised array code; Spark partitions, shuffles and
recovers the work.
"""

import sys

from pyspark import cloudpickle

# Python workers get this package's functions by value, so that executors need
# numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
