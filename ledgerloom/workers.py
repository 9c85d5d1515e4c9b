"""Make the package importable by Python workers in local sessions.

Arrow-batched Python steps (vector blocks, encoders, ticket de-duplication,
file sniffing) run functions of this package on the executors. A cluster
installs the package on its executors (or passes it with ``--py-files``); a
local session started from any folder gets it shipped here, once per
SparkContext, as a zip of the package added with ``addPyFile``.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _shipped or not sc.master.startswith("local"):
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="ledgerloom-pkg-"), "ledgerloom.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(out)
    _shipped.add(key)
