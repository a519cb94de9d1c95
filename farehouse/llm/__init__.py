"""Operators that prepare a text corpus for training a language model.

Nothing else in the library imports this package. Its functions are pickled by value and shipped with each
task, so executors need only numpy, pandas, pyarrow, regex, tokenizers and xxhash installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
