"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this subpackage. Its functions are pickled by value, so
executors need NumPy, PyArrow, xxhash and tokenizers, but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
