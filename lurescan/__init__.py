"""Collect, profile and classify phishing and legitimate URLs with Apache Spark.

Label 0 is phishing and label 1 is legitimate throughout, and a higher score always means more likely phishing.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions and their helpers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
