"""Operators that turn a text corpus into training data for language models.

Spark handles partitioning, joins and aggregation. Tasks process bounded-size Arrow batches with
NumPy, except in ``personal_data`` and ``urls``, which run entirely in the JVM.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
