"""Text corpus preprocessing for language model training: filtering, deduplication and encoding.

Unless documented otherwise, each operator takes a DataFrame with an integer `doc_id` and a string
`text`, and returns all rows with added columns. Other input columns pass through, unless an output
column of the same name overwrites them. Nothing else in playlens depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need its dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
