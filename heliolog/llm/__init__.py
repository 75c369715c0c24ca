"""Operators that turn a large text corpus into training data for language models.

Input DataFrames need the columns `doc_id` and `text`, plus `lang` and `source` where documented.
Other columns may have any name. Output columns overwrite existing columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
