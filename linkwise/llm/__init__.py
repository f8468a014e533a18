"""Operators that prepare text corpora for training language models, and the jobs built on them.

The functions that run inside tasks travel with the job, so executors need numpy and pyarrow
but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
