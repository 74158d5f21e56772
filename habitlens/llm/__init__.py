"""Operators that prepare a text corpus for training language models.

Nothing else in habitlens depends on this package. Its task functions are pickled by value, so
executors need the third-party libraries but not habitlens itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
