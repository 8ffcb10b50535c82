"""Spark pipelines that parse stored pages and feeds from letting agencies into typed rental listings."""

import sys

from pyspark import cloudpickle

# Serialise the few Python helpers with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
