"""Making the package available to Python workers.

Steps that run Python on the executors (isolation forest, tree attributions)
need ``claimrisk`` importable there. On a cluster the usual way is to install
it on the executors or pass it with ``--py-files``; when neither was done,
``ship_package`` zips the installed package once per Spark context and adds it
with ``SparkContext.addPyFile``.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(root)
    archive = os.path.join(tempfile.mkdtemp(prefix="claimrisk-pyfiles-"), "claimrisk.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    z.write(path, os.path.relpath(path, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
