"""Task-level kernels that the corpus operators run on rows Spark has partitioned and shuffled.

These modules import only other kernels and are pickled by value with the tasks that use them.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
