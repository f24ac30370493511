"""Spark jobs for energy statistics, forecasting, networks, text classification and assistant logs."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy helpers by value into task closures, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
