"""Operators that turn a raw text corpus into training data. Nothing else in the library depends on them."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value so that they ship with each task and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
