"""Text corpus preprocessing for language model training.

A document table has an integer `doc_id` column and a `text` column. Operators that add columns
overwrite existing columns of the same name and preserve all others, regardless of their names.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
