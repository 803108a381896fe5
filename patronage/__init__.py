"""patronage: customer segmentation and lifetime value on Spark.

A library of ``DataFrame -> DataFrame`` operators for customer analytics:
profiling a customer snapshot, capping outliers, recency/frequency/monetary
(RFM) scoring and segmentation, campaign audiences, BG/NBD and Gamma-Gamma
models fitted as distributed Spark jobs, and discounted customer lifetime
value with value tiers.  Every pass over customer rows is a Spark job; only
parameters, quantile edges and other bounded summaries reach the driver.
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Code that runs inside Spark tasks (Arrow-batched UDFs, ``mapInPandas``
# kernels) is shipped with the task by value, so executors need no installed
# copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
