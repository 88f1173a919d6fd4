"""Operators that prepare document collections for language-model training.

Every operator takes DataFrames, keeps its working columns apart from the
caller's, and leaves partitioning and recovery to Spark.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with the job, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules["wordbond"])
