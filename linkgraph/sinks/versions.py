"""Versioned tables: each update is written to a new folder ``v000001``, ``v000002`` ...

A version counts once its writer committed it (Spark's ``_SUCCESS`` marker);
an update that stopped half way leaves an uncommitted folder that readers
skip, so a restarted job resumes from the last committed version. Old
versions are never changed or removed.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import SparkSession

from linkgraph.sources.files import exists, names_in

_VERSION = re.compile(r"^v(\d{6})$")


def version_paths(root: str, last_table: str = "") -> list[tuple[int, str]]:
    """Committed versions under ``root`` as (number, path), oldest first.

    ``last_table``: the table that is written last, where a version is a folder of tables.
    """
    spark = SparkSession.active()
    out = []
    for name in names_in(spark, root):
        m = _VERSION.match(name)
        path = os.path.join(root, name)
        if m and exists(spark, os.path.join(path, last_table, "_SUCCESS")):
            out.append((int(m.group(1)), path))
    return sorted(out)


def latest_version(root: str) -> str | None:
    """Path of the newest committed version, or None."""
    versions = version_paths(root)
    return versions[-1][1] if versions else None


def next_version_path(root: str) -> str:
    """Path for a new version, numbered after every folder present (committed or not)."""
    highest = 0
    for name in names_in(SparkSession.active(), root):
        m = _VERSION.match(name)
        if m:
            highest = max(highest, int(m.group(1)))
    return os.path.join(root, f"v{highest + 1:06d}")
