"""Prepare a text corpus for language model training. See ``README.md`` in this directory for usage.

Nothing else in the library depends on this subpackage. Its executor-side code is pickled by value and shipped
with each task, so executors need NumPy, PyArrow, ``xxhash`` and ``tokenizers`` but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
