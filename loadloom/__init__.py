"""Cleaning, features, forecasting and reports for hourly electricity load, on PySpark."""

import sys

from pyspark import cloudpickle

# Pickle task-side helpers by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
