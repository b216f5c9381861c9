"""Retail purchase analytics on Spark: trends, RFM segments, lifetime value and coupon propensity.

Functions of this package that run inside Spark tasks (the pandas UDF
bodies of the exact k-means solver and of SMOTE) are sent to the executors
by value, so a cluster runs them without the package being installed on
its worker machines.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
