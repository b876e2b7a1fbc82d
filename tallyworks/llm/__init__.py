"""Operators that turn raw text into training data for language models.

The array code is pickled by value and shipped with each task, so executors do not need this package
installed. They do need numpy, pyarrow, xxhash, zstandard and tokenizers.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
