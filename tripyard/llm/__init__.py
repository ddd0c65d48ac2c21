"""Operators that turn a web crawl into training data for language models.

Nothing else in the library depends on this package. Its Python code is pickled by value and shipped
with each task, so executors need the numeric and tokenizer libraries but not tripyard itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
