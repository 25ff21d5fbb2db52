"""Prepare text for training language models: filter, deduplicate, decontaminate, format and mix.

The operators take a DataFrame of documents with `doc_id` and `text`. Unless documented otherwise:

- Null text is treated as empty, and text is never truncated.
- A document is identified by its id and text together, so a row with a null or duplicate id never
  gets the result for a different text. Rows with the same id and text share one result.
- Ties between documents are broken by smallest id (nulls last), then by text digest.
- Other columns are ignored. An input column with the same name as a result column is overwritten.
- Empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
