"""Text preprocessing for LLM training: extraction, filtering, deduplication and mixing.

Nothing else in the library imports this subpackage. Its operators share these conventions:

- Documents have an integer ``doc_id`` and a ``text`` column, and some operators read ``lang`` or
  ``source``. All are nullable, and null text is treated as an empty string.
- Texts are never truncated. Duplicate rows each produce their own output row, and empty input
  produces empty output.
- Extra columns never affect an operator, regardless of their names. An operator that adds columns
  overwrites existing columns of the same name and preserves the rest.
"""

import sys

from pyspark import cloudpickle

# Serialise the numpy code with each task, so executors don't need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
