"""Text corpus preprocessing for language model training.

Operators take documents as a DataFrame with a long ``doc_id`` and a string ``text``. Unless
documented otherwise:

- null text is treated as empty, and long text is never truncated;
- other columns pass through, but an output column overwrites an input column of the same name;
- duplicate rows get identical results;
- empty input returns an empty result with the usual schema.

Intermediate tables are written to ``spark.checkpoint.dir``, so jobs tolerate executor loss.
Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
