"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames.  Functions that run in Python
workers travel with the job, so executors need numpy and pandas but not this
package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
