"""Operators that prepare a text corpus for training a language model. Nothing else in the library depends on them.

Corpus operators take a DataFrame with ``doc_id`` and ``text``. They read only their required columns, so other columns
may have any name. The package is pickled by value: executors need NumPy, PyArrow and xxhash, but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
