"""Immutable, versioned output directories.

Spark cannot overwrite a Parquet directory atomically: it deletes first, then writes. Each write
therefore goes to a new numbered subdirectory and is committed only once Spark adds the ``_SUCCESS``
marker. An interrupted job leaves the previous state intact, and readers never see partial writes.
This module assumes a single writer and never deletes data.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrameWriter, SparkSession

from tallytree.errors import InputError
from tallytree.sources.filesystem import FileSystem

logger = logging.getLogger(__name__)

_TAG_PATTERN = re.compile(r"[\w.-]+")
_VERSION_NAME_PATTERN = re.compile(
    rf"v(?P<number>\d+)-(?P<kind>[a-z]+)(?:-(?P<tag>{_TAG_PATTERN.pattern}))?"
)


@dataclass(frozen=True)
class Version:
    """Metadata for one write. ``tag`` is an idempotency key that lets a rerun detect the write."""

    path: str
    number: int
    kind: str
    tag: str | None


class VersionedFolder:
    """A directory with one subdirectory per version, named ``v<number>-<kind>[-<tag>]``."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self.files = FileSystem(spark, path)

    def started(self) -> Iterator[Version]:
        """Iterate over all versions, including uncommitted ones, newest first."""
        return self._matching("v[0-9]*")

    def finished(self) -> Iterator[Version]:
        """Iterate over committed versions, newest first."""
        return filter(self._is_finished, self.started())

    def latest(self) -> Version | None:
        """Return the latest committed version, if any."""
        return next(self.finished(), None)

    def find(self, tag: str | None) -> Version | None:
        """Return the committed version with this tag, if any."""
        if tag is None:
            return None
        tagged_versions = (
            v
            for v in self._matching(f"v[0-9]*{_format_tag_suffix(tag)}")
            if v.tag == tag
        )
        return next(filter(self._is_finished, tagged_versions), None)

    def write(
        self, writer: DataFrameWriter, kind: str, tag: str | None = None
    ) -> Version:
        """Save the output of ``writer`` as the next version."""
        version_number = next((version.number for version in self.started()), 0) + 1
        if version_number == 1 and self._holds_plain_data():
            raise InputError(
                f"{self.path} holds data that cannot be changed safely in place; "
                "write to a new folder and give this data as its seed"
            )
        version_dir = (
            f"{self.path}/v{version_number:09d}-{kind}{_format_tag_suffix(tag)}"
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            version_dir
        )
        logger.info("wrote %s", version_dir)
        return Version(version_dir, version_number, kind, tag)

    def _matching(self, pattern: str) -> Iterator[Version]:
        for path in self.files.glob(f"{self.path}/{pattern}"):
            if match := _VERSION_NAME_PATTERN.fullmatch(path.rpartition("/")[2]):
                version_dir = f"{self.path}/{match.group()}"
                yield Version(
                    version_dir, int(match["number"]), match["kind"], match["tag"]
                )

    def _is_finished(self, version: Version) -> bool:
        return self.files.exists(f"{version.path}/_SUCCESS")

    def _holds_plain_data(self) -> bool:
        return self.files.is_file(self.path) or self.files.has_match(
            f"{self.path}/[!._]*"
        )


def _format_tag_suffix(tag: str | None) -> str:
    if tag is None:
        return ""
    if not _TAG_PATTERN.fullmatch(tag):
        raise InputError(f"tag {tag!r} may hold only letters, digits, '_', '.' and '-'")
    return f"-{tag}"
