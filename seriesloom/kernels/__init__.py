"""Small NumPy kernels for the steps that Spark's built-in functions cannot express in linear time.

Each kernel processes one pre-aggregated series, or one block of it, inside a task. Kernels are pickled
by value with the task, so executors need NumPy and PyArrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
