"""Prepare text corpora for language model training: cleaning, deduplication, scoring, packing.

Nothing else in the library imports this package.

Document operators read the `doc_id` (bigint) and `text` columns and treat null text as an empty
string. A *word* is a run of characters other than ASCII whitespace.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
