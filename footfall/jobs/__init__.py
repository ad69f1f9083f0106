"""Job entry points.

Each takes a Spark session and the input data directory, and returns a DataFrame. Jobs that write
take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Running a job again with the same ``output_dir`` resumes or repeats it safely.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from footfall.jobs import models, navigation, sessions, streams, topic, traffic

Job = Callable[..., DataFrame]
