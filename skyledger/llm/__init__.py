"""Operations on text corpora for language-model training data.

Each module holds one operation with a general interface over DataFrames; the
functions of ``jobs`` apply them to a folder of tables. Nothing outside this
package imports it.
"""

import sys

from pyspark import cloudpickle

# Tasks get this package's code with their work, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
