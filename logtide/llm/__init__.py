"""Operators that prepare text and vectors for training language models.

Their Python functions travel to the executors with each job, so the package
has to be installed on the driver only.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
