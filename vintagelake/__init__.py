"""A Spark lakehouse for published statistics delivered as recurring, revisable snapshots."""

import sys

from pyspark import cloudpickle

from vintagelake.session import build_session
from vintagelake.sources.tables import Lake

__all__ = ["Lake", "build_session"]

# Serialize the package's code with each task so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
