"""Operators that turn a raw text corpus into training data for language models. See this package's ``README.md``.

Nothing else in the library imports this package. It is pickled by value and shipped with each task, so executors
only need its third-party dependencies installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
