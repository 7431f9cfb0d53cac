"""Operators that prepare text corpora for language-model training.

Functions that run inside Spark's Python workers are sent there by value, so the
package needs to be installed only where the application starts.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
