"""Text-moderation pipelines on Spark: assemble, clean, train, score, evaluate and monitor."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few Python helpers used inside tasks are serialized with them. Executors
# need numpy and pyarrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
