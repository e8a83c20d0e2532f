"""Tables that readers see either in their old or in their new state, on any store.

Every write makes a new folder of its own. Once that is complete, an empty file is created whose name carries a number and
the name of the folder; readers take the folder with the highest number. Creating an empty file is atomic also on object
stores, where renaming a folder is not. A write that stops halfway leaves a folder that nobody reads. Earlier versions
stay, so that queries that are still reading them go on; remove them when none is left.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from sparsereduce import session as S

#: Spark skips names that start with an underscore.
POINTERS = "_published"


def versions(spark: SparkSession, table: str) -> list[tuple[int, str]]:
    """Number and folder of every finished version, oldest first."""
    names = (name.partition("-") for name in S.list_names(spark, f"{table}/{POINTERS}"))
    return sorted((int(number), f"{table}/{folder}") for number, _, folder in names)


def current(spark: SparkSession, table: str) -> str | None:
    """The folder of the latest finished version, or null if there is none."""
    found = versions(spark, table)
    return found[-1][1] if found else None


def publish(spark: SparkSession, table: str, write: Callable[[str], object]) -> str:
    """Let ``write`` fill a new folder, then make it the current version of ``table``. Returns the folder.

    If two writers finish at once, both versions are complete and all readers agree on one of them.
    """
    table = table.rstrip("/")
    name = f"version-{uuid.uuid4().hex[:12]}"
    write(f"{table}/{name}")
    number = max((n for n, _ in versions(spark, table)), default=0) + 1
    S.create_marker(spark, f"{table}/{POINTERS}/{number:012d}-{name}")
    return f"{table}/{name}"
