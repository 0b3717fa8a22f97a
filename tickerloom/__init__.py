"""Spark jobs for daily equity prices, returns, signals and backtests."""

import sys

from pyspark import cloudpickle

# Pickle by value so the NumPy helpers that run on executors are serialized with each task.
# Executors need NumPy, pandas and Arrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
