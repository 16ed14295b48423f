"""Text preprocessing for LLM training: filtering, deduplication, tokenization and data layout.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Nothing else in the
library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the kernels by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
