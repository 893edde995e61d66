"""Training, storage and scoring of the click models."""

import sys

from pyspark import cloudpickle

# Pickle worker functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
