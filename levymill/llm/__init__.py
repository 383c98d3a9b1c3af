"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless
an operator documents otherwise:

- Null text is treated as empty, and text is never truncated.
- Every input row produces one output row, including duplicates and rows with a null ``doc_id``.
- Other columns are ignored regardless of name. Filters and rewrites pass them through unchanged.
- Empty input produces an empty result with the usual schema.

Nothing else in the library imports this package. Its task code is pickled by value and shipped with
each job, so executors need its dependencies installed but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
