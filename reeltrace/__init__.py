"""Audit the recordings of a fleet of video-capture servers with Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side helpers by value, so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
