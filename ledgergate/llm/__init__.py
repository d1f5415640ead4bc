"""Prepare a text corpus for language-model training: scans, filters, deduplication and mixing.

Every operator takes DataFrames and returns a DataFrame. Documents require the columns ``doc_id``
and ``text``; other columns are never read implicitly, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
