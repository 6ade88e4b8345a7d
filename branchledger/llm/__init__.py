"""Text corpus preprocessing for language model training.

Operators read the columns `doc_id` (an integer) and `text`. Unless documented otherwise:

* Each operator returns one row per input row, so duplicate rows give duplicate results and empty
  input gives empty output. Rows with the same id but different text are evaluated independently.
* Null text is treated as an empty string, and text is never truncated.
* Other columns are ignored, regardless of their names. The `drop_*` and `strip_*` functions pass
  them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed. Code that runs on executors
# must therefore not reference anything in the rest of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
