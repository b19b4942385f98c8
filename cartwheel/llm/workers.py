"""What Python workers need before they run this package's functions on texts."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

#: Texts handed to Python at once; keeps a batch of very long texts within a worker's memory.
TEXTS_PER_BATCH = 256
_PACKAGE = Path(__file__).resolve().parents[1]
_supplied: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Send this package to the workers, once for each application, and keep their batches small."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_PER_BATCH))
    application = spark.sparkContext.applicationId
    if application not in _supplied:
        archive = Path(tempfile.mkdtemp(prefix="cartwheel-package-")) / _PACKAGE.name
        made = shutil.make_archive(str(archive), "zip", _PACKAGE.parent, _PACKAGE.name)
        spark.sparkContext.addPyFile(made)
        _supplied.add(application)
