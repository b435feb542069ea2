"""Operators that prepare a text corpus for training a language model.

Unless documented otherwise, operators read documents from the ``doc_id`` and ``text`` columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors only need the third-party dependencies installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
