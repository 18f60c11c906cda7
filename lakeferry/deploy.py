"""Making the package importable by Python workers.

Operators that run Python on the executors (the anchor scan, fetching, file
copies) pickle functions of this package by reference, so the workers must be
able to import it.  On a cluster, install the package in the executors' Python
environment or pass it with ``--py-files``; ``ship_package`` does the latter
from a running session, once per application: it zips the package into the
session's shared checkpoint folder and adds that file to the job.
"""

from __future__ import annotations

import io
import os
import threading
import uuid
import zipfile

from pyspark.sql import SparkSession

_LOCK = threading.Lock()
_SHIPPED: set[str] = set()


def _package_zip() -> bytes:
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, dirs, files in os.walk(package_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, parent))
    return buf.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Add this package to the Python path of every executor, unless the
    session says it is installed (``spark.lakeferry.installed=true``)."""
    from lakeferry.settings import shared_folder
    from lakeferry.sources.storage import filesystem

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    with _LOCK:
        if key in _SHIPPED:
            return
        if sc.getConf().get("spark.lakeferry.installed", "false") != "true":
            target = f"{shared_folder(spark)}/lakeferry-pyfiles/{uuid.uuid4().hex}/lakeferry.zip"
            fs, path = filesystem(target)
            fs.create_dir(os.path.dirname(path), recursive=True)
            with fs.open_output_stream(path) as out:
                out.write(_package_zip())
            sc.addPyFile(target)
        _SHIPPED.add(key)
