"""Spark jobs for top-N movie recommendation and offline evaluation."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle task code by value, so executors need NumPy, pandas and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
