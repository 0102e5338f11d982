"""Prepare training data for language models by scoring, filtering, deduplicating, mixing and encoding documents.

Every operator takes a DataFrame with a string column ``text`` and, if it needs to identify documents, an
integer column ``doc_id``. Other columns may have any name. An operator that adds a column replaces an input
column of the same name; one that only filters or edits returns exactly the input columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
