"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer `doc_id` and a string `text`. They
ignore all other columns, regardless of name, and treat null text as an empty string. Conversation
operators take one row per turn; see `turns`.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
