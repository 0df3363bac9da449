"""Text corpus preparation for language model training: filtering, deduplication, scanning and tokenization.

Documents are rows with `doc_id` and `text` columns. Operators that add columns overwrite any existing column of
the same name and leave all others unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle Arrow UDFs by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
