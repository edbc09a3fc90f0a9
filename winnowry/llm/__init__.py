"""Text corpus preparation for language models: extraction, filtering, deduplication, mixing and tokenization.

The rest of the library does not depend on this package. Its operators read only the specified input
columns, so other columns can have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
