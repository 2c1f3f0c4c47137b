"""JSON manifests that record the properties of a directory of tables and whether its write completed."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from tripleshard.execution import files

_MANIFEST_FILE = "manifest.json"


def write_manifest(
    spark: SparkSession, folder: str, *, complete: bool = True, **properties: Any
) -> None:
    files.write_text(
        spark,
        f"{folder}/{_MANIFEST_FILE}",
        json.dumps({"complete": complete, **properties}),
    )


@contextmanager
def writing(spark: SparkSession, folder: str, **properties: Any) -> Iterator[None]:
    """Mark a directory as incomplete on entry, then as complete with these properties if the block succeeds."""
    write_manifest(spark, folder, complete=False, **properties)
    yield
    write_manifest(spark, folder, **properties)


def read_manifest(spark: SparkSession, folder: str) -> dict[str, Any] | None:
    """Return the manifest properties, or None if the manifest is missing, malformed or marked incomplete."""
    try:
        properties = json.loads(
            files.read_text(spark, f"{folder}/{_MANIFEST_FILE}") or "{}"
        )
    except json.JSONDecodeError:
        return None
    return properties if properties.pop("complete", False) else None
