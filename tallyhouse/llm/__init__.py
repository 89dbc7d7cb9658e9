"""Operators that transform a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Its task code is pickled by value, so executors
need the third-party packages in the ``llm`` extra but do not need the library itself installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
