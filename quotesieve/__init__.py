"""Stock screening on Spark: builds typed snapshots, screens and reports from stored pages and files."""

import sys

from pyspark import cloudpickle

# Pickle by value so that the few helpers that run in Python workers are serialized with
# their tasks, and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
