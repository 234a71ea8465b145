"""Preparation of training text for language models, one module per operator.

Helper functions of this package travel to the Python workers by value, so
the workers need its third-party libraries but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
