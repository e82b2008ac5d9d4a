"""Preparing text corpora for training language models.

Functions of this package that run inside tasks travel with the task, so
executors need the third-party libraries but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
