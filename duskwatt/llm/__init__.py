"""Text corpus preparation for language-model training: reading, filtering, deduplicating, tokenizing and packing.

Documents have `doc_id` and `text` columns; pages have `page_id`, `url` and `html`. Throughout, null text is treated
as empty, ids may be null or duplicated, and empty input gives empty output. Scoring functions return one row per input
row and ignore extra columns; filters and transformations preserve extra columns, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle the functions that tasks use by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
