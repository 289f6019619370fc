"""Turn raw statistical feeds into analysis-ready country panels with Spark."""

import sys

from pyspark import cloudpickle

from panelmill.feeds import FeedCatalog, FeedSpec
from panelmill.schema import CORE_INDICATORS, MissingColumnError

__all__ = ["CORE_INDICATORS", "FeedCatalog", "FeedSpec", "MissingColumnError"]

# Pickle by value so that the few functions that run in Python workers are serialized with their
# tasks and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
