"""NumPy helpers that run inside tasks, on one Arrow batch at a time.

They import nothing else from this package and travel with the task, so executors need no copy of
the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
