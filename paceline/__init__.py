"""Spark jobs for GPS tracks, cycling efforts and blog posts."""

import sys

from pyspark import cloudpickle

# Pickle the few Python functions that run on executors by value, so executors need NumPy, pandas
# and PyArrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
