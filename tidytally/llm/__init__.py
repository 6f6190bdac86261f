"""Prepare text corpora for language-model training: filtering, deduplication, packing and formatting.

Document operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. They read
only the columns they specify, so other columns can have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
