"""Text preprocessing for language models: filtering, deduplication, scoring, tokenization and packing.

Operators take a DataFrame with ``doc_id`` and ``text`` columns and treat null text as an empty string. Operators that
add columns preserve all rows, including duplicates, and overwrite existing columns of the same name.
"""

from pyspark import cloudpickle

import contrail

# Pickle the library by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(contrail)
