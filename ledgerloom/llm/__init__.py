"""Operators that turn raw text into training data for language models.

Nothing else in the library depends on this package. Its task code is pickled by value, so
executors need NumPy, PyArrow, pandas, xxhash and tokenizers, but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
