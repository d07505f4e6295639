"""Atomic, versioned publishing of job output.

Each run writes a new numbered directory and writes its commit marker last. Readers use the latest
committed directory, so they see the old output or the new one but never a mix, even on object
stores, where directories cannot be renamed. Nothing is deleted; ``VersionedOutput.superseded``
lists the releases that are safe to delete.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from parcelclock.runtime import run_concurrently, new_scratch_path, materialize
from parcelclock.storage import Storage

logger = logging.getLogger(__name__)

MARKER_FILE = "_RELEASE.json"
_RELEASE_NAME_PATTERN = re.compile(r"release-(\d{8})-[0-9a-f]{8}")


@dataclass(frozen=True)
class Release:
    """One run's output directory, with the metadata (``notes``) saved in its commit marker.

    The ``builds_on`` entry lists earlier releases whose files this one still references.
    """

    root: str
    name: str
    notes: dict[str, Any] = field(default_factory=dict)

    def path(self, *parts: str) -> str:
        """Return the path of the release directory, or of an entry inside it."""
        return "/".join([self.root, self.name, *parts])


class VersionedOutput:
    """The releases of one named output. Concurrent writers are not supported.

    Without an ``output_dir``, it uses a new scratch path in the session's shared directory.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None, name: str):
        self._spark = spark
        self._storage = Storage(
            spark, str(output_dir or new_scratch_path(spark, "output"))
        )
        self.root = f"{self._storage.root}/{name}"

    def current(self) -> Release | None:
        """Return the latest committed release, or None if there is none."""
        for name in reversed(self._names()):
            marker_path = f"{self.root}/{name}/{MARKER_FILE}"
            if self._storage.exists(marker_path):
                return Release(
                    self.root, name, json.loads(self._storage.read_text(marker_path))
                )
        return None

    @contextmanager
    def publish(self) -> Iterator[Release]:
        """Yield a new release to write into; it is committed only if the block succeeds."""
        release_names = self._names()
        version = (
            int(_RELEASE_NAME_PATTERN.fullmatch(release_names[-1])[1]) + 1
            if release_names
            else 1
        )
        release = Release(self.root, f"release-{version:08d}-{uuid.uuid4().hex[:8]}")
        yield release
        self._storage.write_text(release.path(MARKER_FILE), json.dumps(release.notes))
        logger.info("published %s", release.path())

    def publish_tables(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Publish Parquet tables in one release, and return the written tables by name."""
        with self.publish() as release:
            writes = [
                partial(materialize, df, release.path(name))
                for name, df in tables.items()
            ]
            return dict(
                zip(tables, run_concurrently(self._spark, *writes), strict=True)
            )

    def superseded(self) -> list[str]:
        """Return the paths of earlier releases that the current one does not reference."""
        current = self.current()
        if current is None:
            return []
        referenced_names = set(current.notes.get("builds_on", ()))
        earlier_names = [name for name in self._names() if name < current.name]
        return [
            f"{self.root}/{name}"
            for name in earlier_names
            if name not in referenced_names
        ]

    def entries(self, release: Release, subdir: str) -> list[str]:
        """List the file and directory names in a subdirectory of ``release``."""
        return self._storage.list_names(release.path(subdir))

    def _names(self) -> list[str]:
        return sorted(
            filter(_RELEASE_NAME_PATTERN.fullmatch, self._storage.list_names(self.root))
        )
