"""The steps that run inside tasks, on one bounded block of rows at a time.

They travel with the task, so executors need not have this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
