"""Versioned output folders with atomic commits. Existing files are never deleted.

Spark cannot update Parquet or text files in place, and overwriting a folder deletes the old rows
before the new ones exist. Each write therefore goes to a new, numbered subfolder, which becomes
visible to readers once it has a ``_SUCCESS`` marker::

    review_table/00000001-whole-3fa85f64/    full overwrite
    review_table/00000002-added-9b2e11c0/    append
    review_table/00000003-slice-51d07a2e/    partial overwrite of rows matching given values

An interrupted write leaves an uncommitted subfolder, which readers ignore. Old versions remain as
an audit trail, subject to the site's retention policy.

Versions derived from the previous one use optimistic concurrency control: a pending write must
claim its version number before it commits. If two writers start from the same version, the second
to finish fails, which prevents lost updates.
"""

from __future__ import annotations

import json
import operator
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import groupby
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.sources import filesystem
from grantscope.sources.formats import PARQUET, FileFormat
from grantscope.sources.schemas import Schema, create_empty_df

_VERSION_NAME_PATTERN = re.compile(r"(\d{8})-(added|slice|whole)-[0-9a-f]{8}")
_VERSION_KIND_BY_MODE = {"overwrite": "whole", "append": "added"}
# Prefix of a slice's empty marker file. The suffix encodes the column values it overwrites.
_SLICE_MARKER = "_replaces_"
_METADATA_FILE = "_note.json"

Slice = tuple[tuple[str, str], ...]


class ConcurrentWriteError(RuntimeError):
    """Another writer changed the folder during a pending write, which was not committed."""


class Version(NamedTuple):
    """A committed write. For a slice, ``replaces`` holds the column values it overwrites."""

    number: int
    is_whole: bool
    path: str
    replaces: Slice = ()


def build_slice_predicate(slice_key: Slice) -> Column:
    """Build a null-safe predicate for rows that match every column value in ``slice_key``."""
    return reduce(
        operator.and_, (F.col(name).eqNullSafe(value) for name, value in slice_key)
    )


class PendingWrite(NamedTuple):
    """The staged ``rows`` of a version, and a callback that appends the rest and commits it."""

    rows: DataFrame
    complete: Callable[[DataFrame], None]


class VersionedFolder:
    """A dataset consisting of the latest full overwrite and all subsequent appends and slices."""

    def __init__(
        self, spark: SparkSession, path: str, file_format: FileFormat = PARQUET
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.file_format = file_format

    def history(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for name in reversed(filesystem.list_names(self.spark, self.path)):
            match = _VERSION_NAME_PATTERN.fullmatch(name)
            path = f"{self.path}/{name}"
            if match and filesystem.is_complete(self.spark, path):
                slice_key = self._slice_of(path) if match[2] == "slice" else ()
                yield Version(int(match[1]), match[2] == "whole", path, slice_key)

    def _slice_of(self, path: str) -> Slice:
        names = filesystem.list_names(self.spark, path)
        marker = next(name for name in names if name.startswith(_SLICE_MARKER))
        return tuple(json.loads(unquote(marker.removeprefix(_SLICE_MARKER))).items())

    def latest(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return next((version.number for version in self.history()), 0)

    def versions(self, as_of: int | None = None) -> list[Version]:
        """Return the versions in the snapshot at ``as_of`` (default: latest), oldest first."""
        snapshot = []
        for version in self.history():
            if as_of is None or version.number <= as_of:
                snapshot.append(version)
                if version.is_whole:
                    break
        return snapshot[::-1]

    def _new_version(
        self, mode: str, number: int | None = None, slice_key: Slice = ()
    ) -> Version:
        if mode not in _VERSION_KIND_BY_MODE:
            raise ValueError(
                f"mode must be one of {list(_VERSION_KIND_BY_MODE)}, not {mode!r}"
            )
        number = self.latest() + 1 if number is None else number
        kind = "slice" if slice_key else _VERSION_KIND_BY_MODE[mode]
        path = f"{self.path}/{number:08d}-{kind}-{uuid.uuid4().hex[:8]}"
        return Version(number, kind == "whole", path, slice_key)

    def write(
        self,
        df: DataFrame,
        mode: str = "overwrite",
        partition_by: Sequence[str] = (),
        number: int | None = None,
        **options: object,
    ) -> Version:
        """Write version ``number`` (default: next). ``mode`` is ``overwrite`` or ``append``."""
        version = self._new_version(mode, number)
        writer = self.file_format.writer(df, partition_by=partition_by)
        writer.options(**options).save(version.path)
        return version

    def _claim_path(self, number: int) -> str:
        return f"{self.path}/.claim-{number:08d}"

    def settled(self) -> int:
        """Finish any commit interrupted after claiming its version, then return ``latest``."""
        for name in filesystem.list_names(
            self.spark, self._claim_path(self.latest() + 1)
        ):
            if _VERSION_NAME_PATTERN.fullmatch(name):
                filesystem.mark_complete(self.spark, f"{self.path}/{name}")
        return self.latest()

    def note(self, as_of: int | None = None) -> dict:
        """Return the metadata of the latest version up to ``as_of``, or ``{}`` if it has none."""
        paths = [f"{version.path}/{_METADATA_FILE}" for version in self.versions(as_of)]
        has_metadata = paths and filesystem.exists(self.spark, paths[-1])
        return (
            json.loads(filesystem.read_text(self.spark, paths[-1]))
            if has_metadata
            else {}
        )

    def begin(
        self,
        df: DataFrame,
        only: Mapping[str, str] | None = None,
        base_version: int | None = None,
        note: Mapping | None = None,
    ) -> PendingWrite:
        """Stage ``df`` as the start of an overwrite whose remaining rows depend on it.

        Args:
            df: The initial rows of the new version.
            only: If given, overwrite only the rows that match these column values.
            base_version: The version the new one is derived from. Defaults to ``settled()``. If
                another writer commits on top of it first, this commit raises
                ``ConcurrentWriteError``.
            note: Metadata committed atomically with the rows.
        """
        number = 1 + (self.settled() if base_version is None else base_version)
        version = self._new_version(
            "overwrite", number, tuple(sorted((only or {}).items()))
        )
        self.file_format.writer(df, mark_complete=False).save(version.path)
        if only:
            marker = _SLICE_MARKER + quote(json.dumps(dict(version.replaces)), safe="")
            filesystem.touch(self.spark, f"{version.path}/{marker}")
        if note:
            filesystem.write_text(
                self.spark, f"{version.path}/{_METADATA_FILE}", json.dumps(note)
            )

        def commit(remaining_df: DataFrame) -> None:
            writer = self.file_format.writer(remaining_df, mark_complete=False)
            writer.mode("append").save(version.path)
            claim_args = self._claim_path(number), version.path.rpartition("/")[2]
            if self.latest() >= number or not filesystem.claim(self.spark, *claim_args):
                raise ConcurrentWriteError(
                    f"Another writer made version {number} of {self.path}"
                )
            filesystem.mark_complete(self.spark, version.path)

        return PendingWrite(self.read_versions([version], df.schema), commit)

    def read(self, schema: Schema | None = None, as_of: int | None = None) -> DataFrame:
        """Read the snapshot at ``as_of`` (default: latest). Later writes do not affect it."""
        dfs, replaced_slices = [], []
        for slice_key, group in groupby(
            reversed(self.versions(as_of)), lambda v: v.replaces
        ):
            if slice_key in replaced_slices:
                continue
            df = self.read_versions([next(group)] if slice_key else list(group), schema)
            dfs.append(
                reduce(
                    lambda acc, key: acc.filter(~build_slice_predicate(key)),
                    replaced_slices,
                    df,
                )
            )
            if slice_key:
                replaced_slices.append(slice_key)
        return (
            reduce(DataFrame.unionByName, dfs)
            if dfs
            else self.read_versions([], schema)
        )

    def read_versions(
        self, versions: Sequence[Version], schema: Schema | None = None
    ) -> DataFrame:
        """Read only the rows written by the given versions."""
        if not versions:
            if schema is None:
                raise FileNotFoundError(f"No complete version in {self.path}")
            return create_empty_df(self.spark, schema)
        reader = self.file_format.reader(self.spark, schema).option(
            "recursiveFileLookup", True
        )
        return self.file_format.unescaped(
            reader.load([version.path for version in versions])
        )


def save(df: DataFrame, path: str, file_format: FileFormat = PARQUET) -> DataFrame:
    """Overwrite the versioned folder at ``path`` with ``df`` and read back the result."""
    folder = VersionedFolder(df.sparkSession, path, file_format)
    folder.write(df)
    return folder.read(df.schema)
