"""A pointer to the current version of something stored, such as a model or a table.

New versions are written beside the old ones and become current only when they are complete,
in one step. A job that reads during a change, or after one that failed, therefore gets the
whole version from before. One job at a time may switch a pointer.
"""

from __future__ import annotations

import json
import os
import uuid
from typing import Any

from pyspark.sql import SparkSession

from riskframe.sources.workspace import located


def _files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the pointer files in ``folder``, oldest first."""
    system, place = located(spark, folder)
    if not system.exists(place):
        return []
    return sorted(name for status in system.listStatus(place) if (name := status.getPath().getName())[0].isdigit())


def switch_to(spark: SparkSession, folder: str, version: dict[str, Any]) -> None:
    """Make ``version`` (any facts that JSON can hold) the current one.

    The pointer is the newest of a row of numbered files. Each is written under another name
    and renamed when complete, so there is a whole pointer at any moment.
    """
    known = _files(spark, folder)
    number = int(known[-1].split(".")[0]) + 1 if known else 1
    system, draft = located(spark, os.path.join(folder, f"_{uuid.uuid4().hex}"))
    out = system.create(draft)
    out.write(bytearray(json.dumps(version).encode()))
    out.close()
    if not system.rename(draft, located(spark, os.path.join(folder, f"{number:012d}.json"))[1]):
        raise OSError(f"could not switch {folder} to {version}")


def current(spark: SparkSession, folder: str) -> dict[str, Any] | None:
    """The facts of the current version, or None if there is none yet."""
    known = _files(spark, folder)
    if not known:
        return None
    return json.loads(spark.read.text(os.path.join(folder, known[-1]), wholetext=True).first()[0])
