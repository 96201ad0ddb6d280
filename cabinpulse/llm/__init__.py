"""Text corpus preprocessing for language model training.

Document operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise, all operators handle edge cases the same way:

- Words are delimited by spaces and U+0009 to U+000D. Null text is treated as an empty string,
  and long text is never truncated.
- Each row is a separate document. IDs are only labels and may be null or duplicated.
- An empty input returns an empty DataFrame with the usual schema.
- Extra columns may have any name. When input columns are passed through, an output column
  replaces any input column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
