"""Text corpus preparation for language-model training: filtering, deduplication, scoring, tokenization and packing.

Every operator takes a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- Null text is treated as empty, and texts are never truncated.
- Every row is treated as a document, including duplicate rows and rows with a null id.
- Reports have one row per input row and contain only their own columns, which avoids name collisions
  with other input columns. Filters preserve all input columns, regardless of their names.
- Empty input produces an empty result.
"""

from pyspark import cloudpickle

import yardline

# Pickle the package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(yardline)
