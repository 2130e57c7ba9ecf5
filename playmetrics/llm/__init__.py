"""Preparation of text corpora for language-model training.

Each module holds one operator with a general interface; ``queries`` applies
them to whole data folders.  Nothing outside this package imports it.

Functions that run inside tasks travel with the task, so workers need numpy
and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
