"""Operators that prepare a text corpus for training a language model. Nothing else in the library depends on them."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with tasks and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
