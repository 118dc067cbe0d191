"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Tasks carry the code of these operators, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
