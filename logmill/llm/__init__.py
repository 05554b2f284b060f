"""Preparing training data for language models: documents, pages and conversations."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to Spark's tasks by value, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
