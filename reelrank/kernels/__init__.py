"""NumPy kernels that run inside tasks, on blocks partitioned and shuffled by Spark.

These modules import nothing else from the library and are pickled by value with their tasks, so
the library does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
