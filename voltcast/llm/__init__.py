"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Python tasks carry this package's functions with them, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
