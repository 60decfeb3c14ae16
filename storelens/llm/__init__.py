"""Operators that turn raw web text into training data for language models.

Each module holds one operator with its own interface, and the job that applies it to a data folder.
Nothing else in the package imports this one.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with the job, so that workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
