"""Corpus preparation for language model training: extraction, scoring, deduplication and packing.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Spark handles
partitioning, shuffles and joins; within each task, NumPy processes batches of bounded byte size.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
