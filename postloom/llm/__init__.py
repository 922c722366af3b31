"""Operators that turn a table of documents into training data for language models."""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value, so executors do not need to have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
