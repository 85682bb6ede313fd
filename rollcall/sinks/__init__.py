"""Sinks for user-facing output: per-branch files, chart images and email.

These are the only modules whose code runs in the executors' Python workers. They are pickled by value
with the tasks, so the package only needs to be installed on the driver.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
