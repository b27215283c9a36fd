"""Make this package importable by Python workers on executors."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set = set()
#: Bytes of the rows that Spark hands to a Python stage at once, about.
BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Bound the rows that Python workers get at once by their size. Spark's own bounds are 10,000 rows and 64 MB:
    thousands of long streams or pages fill a worker's memory several times over. A session's own setting stays."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if name not in spark.conf.getAll:
        spark.conf.set(name, BATCH_BYTES)


def ship_package(spark: SparkSession) -> None:
    """Add a zip of the package to the job once per SparkContext (``addPyFile``).

    Executors may not have this package installed; Python stages that call back into it need
    the code shipped with the job. Such stages also get their rows in batches of bounded size.
    """
    bound_batches(spark)
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="flowmatch-pkg-")
    zip_path = os.path.join(out_dir, "flowmatch.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    arc = os.path.join("flowmatch", os.path.relpath(full, pkg_dir))
                    zf.write(full, arc)
    sc.addPyFile(zip_path)
    _SHIPPED.add(app)
