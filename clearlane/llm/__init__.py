"""Text corpus preparation for language model training: profiling, filtering, deduplication, archiving and packing.

The operators take a DataFrame of documents with the columns `doc_id` and `text`. All of them treat null
text as an empty string, return no rows for empty input, and accept extra columns with any name. Each
operator documents how it handles null IDs and duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
