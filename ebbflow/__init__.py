"""Customer lifecycle analytics on Apache Spark.

Order lines are enriched with web attribution and CRM contacts, and every customer is labelled
month by month as new, recurring, inactive, churned or recovered.
"""

import sys

from pyspark import cloudpickle

from ebbflow.period import Period

__all__ = ["Period"]

# Pickle this package by value so its code is serialized with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
