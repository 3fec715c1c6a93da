"""Operators that prepare text for training language models.

Spark handles partitioning, shuffles and aggregation; NumPy and Arrow process bounded-size slices within each task.
Nothing else in the library imports this package.

All operators treat null text as empty and work on whole texts. Operators that add columns preserve the other input
columns and overwrite any with the same name as an added column. All other operators ignore extra columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with the tasks and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
