"""Operators that prepare a text corpus for training a language model.

All operators follow these conventions:

- A document table has ``doc_id`` (bigint) and ``text`` columns; some operators also read ``lang`` or ``source``.
- A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
- Other columns pass through. An output column overwrites any input column of the same name.
- Rows with the same id and text count as one document and get the same result. Documents are ordered by id, nulls
  last, with a hash of the text as the tiebreaker.
- Intermediate results are materialized as tables in the session's shared folder, so they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so it doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
