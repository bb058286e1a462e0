"""NumPy kernels that run inside tasks, on one bounded block of rows at a time.

They depend only on numpy and pyarrow and are pickled by value with the task, so this package does not need
to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
