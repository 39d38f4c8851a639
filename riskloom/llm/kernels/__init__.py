"""The array steps that the corpus operators run inside tasks, on a few megabytes at a time.

They import only each other and travel with the task, so executors need no copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
