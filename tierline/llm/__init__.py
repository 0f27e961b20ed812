"""Operators for preparing language-model training data.

Parts of these modules run inside Spark tasks. They are sent along with each
task, so executors need this package's dependencies but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
