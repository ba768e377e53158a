"""Versioned Parquet tables with incremental updates and crash-safe commits."""

from __future__ import annotations

import datetime
import json
from collections import Counter
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakelens.functions.times import utc_day
from wakelens.operators.joins import null_safe_join
from wakelens.scratch import materialise
from wakelens.sources.dataset import list_partition_days
from wakelens.sources.storage import Folder

_INDEX_FILE = "index.json"
_VERSION_COLUMN = "version"
_DAY_COLUMN = "report_day"


class UpdateId(NamedTuple):
    """Idempotency key for a write. Update numbers must increase monotonically within each source."""

    source: str
    number: int = 0


class VersionedTable:
    """A single-writer, merge-on-read Parquet table stored under ``location``.

    Each write goes to a new ``version=N`` directory and is committed atomically by adding it to a small index file.
    Data files are never modified or deleted: an upsert supersedes older rows with the same ``keys``, so its cost
    depends only on the incoming rows. With ``unique_keys`` (one current row per key), reads filter out superseded
    rows without a second scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str | StructType,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        compact_after: int | None = None,
        unique_keys: bool = False,
    ):
        self.spark, self.folder = spark, Folder(location)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.partition_by = list(partition_by)
        self.compact_after = compact_after
        self.unique_keys = unique_keys

    def has(self, update_id: UpdateId | None) -> bool:
        return (
            update_id is not None
            and self._index()["applied"].get(update_id.source, -1) >= update_id.number
        )

    def has_updates(self) -> bool:
        return bool(self._index()["applied"])

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Return the current rows. A ``predicate`` on the key columns also narrows the search for superseded rows."""
        return self._current(self._index()["versions"], predicate)

    def history(self) -> DataFrame:
        """Return all rows written since the last overwrite or compaction, including superseded rows."""
        return self._scan("rows", self._index()["versions"]).select(*self.schema.names)

    def last_written(self) -> DataFrame:
        """Return the rows from the latest write."""
        return self._scan("rows", self._index()["versions"][-1:]).select(
            *self.schema.names
        )

    def append(self, df: DataFrame, update_id: UpdateId | None = None) -> None:
        self._write(df, update_id)

    def upsert(
        self,
        df: DataFrame,
        update_id: UpdateId | None = None,
        replaced: DataFrame | None = None,
    ) -> None:
        """Write ``df``, replacing all existing rows with matching keys.

        If ``replaced`` is given, its keys are matched instead, which allows deleting keys that have no new rows.
        """
        self._write(df, update_id, "rows" if replaced is None else "keys", replaced)

    def overwrite(self, df: DataFrame, update_id: UpdateId | None = None) -> None:
        self._write(df, update_id, "all")

    def compact(self) -> None:
        """Rewrite the current rows as one version. Directories no longer in the index can then be deleted."""
        self.overwrite(self.read())

    def _write(
        self,
        df: DataFrame,
        update_id: UpdateId | None,
        replace_mode: str | None = None,
        replaced: DataFrame | None = None,
    ) -> None:
        if self.has(update_id):
            return
        if replace_mode != "all" and self.compact_after:
            self._compact_if_due()
        versions = [] if replace_mode == "all" else self._index()["versions"]
        self._publish(
            [
                *versions,
                self._new_version(df, replace_mode, replaced if versions else None),
            ],
            update_id,
        )

    def _compact_if_due(self) -> None:
        if len(self._index()["versions"]) >= self.compact_after:
            self.compact()

    def _new_version(
        self,
        df: DataFrame,
        replace_mode: str | None = None,
        replaced: DataFrame | None = None,
    ) -> dict:
        version_id = max(
            (version["number"] + 1 for version in self._index()["versions"]), default=0
        )
        # An interrupted run may have left an uncommitted version directory.
        while self._version_folder("rows", version_id).exists():
            version_id += 1
        typed_df = df.select(
            *[F.col(field.name).cast(field.dataType) for field in self.schema]
        )
        version = {
            "number": version_id,
            "replaces": replace_mode,
            **self._store("rows", version_id, typed_df),
        }
        return (
            version
            if replaced is None
            else version
            | self._store("keys", version_id, replaced[self.keys].distinct())
        )

    def _store(self, kind: str, version_id: int, df: DataFrame) -> dict:
        """Write a version's rows or replaced keys, and return the metadata to record in the index."""
        writer = (
            df.write.partitionBy(*self.partition_by) if kind == "rows" else df.write
        )
        writer.parquet(self._version_folder(kind, version_id).location)
        return {}

    def _publish(self, versions: list[dict], update_id: UpdateId | None = None) -> None:
        applied = self._index()["applied"] | (
            {update_id.source: update_id.number} if update_id else {}
        )
        self.folder.write(
            _INDEX_FILE,
            json.dumps({"versions": versions, "applied": applied}, indent=1).encode(),
        )

    def _index(self) -> dict:
        try:
            return json.loads(self.folder.read(_INDEX_FILE))
        except FileNotFoundError:
            return {"versions": [], "applied": {}}

    def _version_folder(self, kind: str, version_id: int) -> Folder:
        return self.folder.child(kind).child(f"{_VERSION_COLUMN}={version_id}")

    def _locations(self, kind: str, version: dict) -> list[str]:
        return [self._version_folder(kind, version["number"]).location]

    def _current(
        self, versions: Sequence[dict], predicate: Column | None = None
    ) -> DataFrame:
        predicate = F.lit(True) if predicate is None else predicate
        df = self._scan("rows", versions).filter(predicate)
        for kind in ("rows", "keys"):
            upsert_versions = [
                version for version in versions[1:] if version["replaces"] == kind
            ]
            if upsert_versions and kind == "rows" and self.unique_keys:
                df = df.withColumn(
                    "_newest",
                    F.max(_VERSION_COLUMN).over(Window.partitionBy(*self.keys)),
                )
                df = df.filter(F.col(_VERSION_COLUMN) == F.col("_newest")).drop(
                    "_newest"
                )
            elif upsert_versions:
                upserts = self._scan(kind, upsert_versions).filter(predicate)
                latest_per_key = upserts.groupBy(*self.keys).agg(
                    F.max(_VERSION_COLUMN).alias("_newest")
                )
                df = null_safe_join(
                    df,
                    latest_per_key,
                    self.keys,
                    "anti",
                    F.col("_newest") > F.col(_VERSION_COLUMN),
                )
        return df.select(*self.schema.names)

    def _scan(self, kind: str, versions: Sequence[dict]) -> DataFrame:
        schema = StructType(
            [
                field
                for field in self.schema
                if kind == "rows" or field.name in self.keys
            ]
        )
        reader = self.spark.read.schema(schema.add(_VERSION_COLUMN, "long"))
        if locations := [
            location
            for version in versions
            for location in self._locations(kind, version)
        ]:
            return reader.option("basePath", self.folder.uri(kind)).parquet(*locations)
        return reader.parquet().limit(0)


class HourlyTable(VersionedTable):
    """A versioned table with an ``hour_s`` column, partitioned and compacted by day. Any keys must include ``hour_s``.

    The index records each version's day partitions, so other days are pruned without a directory listing.
    """

    def on_days(self, days: Iterable[datetime.date | str]) -> DataFrame:
        return self._current(_filter_versions_by_day(self._index()["versions"], days))

    def around_last_upsert(self, days: Iterable[datetime.date | str]) -> DataFrame:
        """Return the rows for ``days``, flagging whether each was current ``before`` and ``after`` the last write.

        Keys must be unique.
        """
        versions = self._index()["versions"]
        next_version = F.lead(_VERSION_COLUMN).over(
            Window.partitionBy(*self.keys).orderBy(_VERSION_COLUMN)
        )
        last_version = F.lit(versions[-1]["number"])
        was_current = (F.col(_VERSION_COLUMN) < last_version) & (
            F.coalesce(next_version, last_version) == last_version
        )
        df = self._scan("rows", _filter_versions_by_day(versions, days))
        return df.select(
            *self.schema.names,
            was_current.alias("before"),
            next_version.isNull().alias("after"),
        )

    def before_last_append(self, keys: Sequence[str]) -> DataFrame:
        """Return earlier rows that match a row of the last write on ``keys``, which must include ``hour_s``.

        Only overlapping day partitions are scanned, so rows for a new day add no read cost.
        """
        versions = self._index()["versions"]
        earlier, last = versions[:-1], versions[-1:]
        if not (
            overlapping := _filter_versions_by_day(
                last, (day for version in earlier for day in version["rows"])
            )
        ):
            return self._current([])
        appended_keys = materialise(
            self._scan("rows", overlapping).select(*keys).distinct()
        )
        return null_safe_join(
            self.in_hours_of(appended_keys, skip_last_write=True),
            appended_keys,
            keys,
            "semi",
        )

    def in_hours_of(self, df: DataFrame, skip_last_write: bool = False) -> DataFrame:
        """Return the stored rows for the hours present in ``df``.

        The distinct hours are collected to the driver; their number is bounded by the date range. Files are sorted
        by hour, so Parquet statistics allow the other hours of those days to be skipped.
        """
        hour_to_day = dict(
            df.select("hour_s").distinct().select("hour_s", utc_day("hour_s")).collect()
        )
        predicate = F.expr(f"hour_s IN ({', '.join(map(str, hour_to_day)) or 'NULL'})")
        versions = self._index()["versions"]
        return self._current(
            _filter_versions_by_day(
                versions[:-1] if skip_last_write else versions, hour_to_day.values()
            ),
            predicate,
        )

    def _compact_if_due(self) -> None:
        versions = self._index()["versions"]
        n_versions = Counter(
            day
            for version in versions
            for day in {*version["rows"], *version.get("keys", ())}
        )
        if due_days := {
            day for day, n in n_versions.items() if n >= self.compact_after
        }:
            self._publish(
                [
                    *_filter_versions_by_day(versions, n_versions.keys() - due_days),
                    self._new_version(self.on_days(due_days)),
                ]
            )

    def _store(self, kind: str, version_id: int, df: DataFrame) -> dict:
        folder = self._version_folder(kind, version_id)
        sorted_df = df.withColumn(_DAY_COLUMN, utc_day("hour_s")).sortWithinPartitions(
            _DAY_COLUMN, "hour_s"
        )
        sorted_df.write.partitionBy(_DAY_COLUMN).parquet(folder.location)
        return {kind: [str(day) for day in list_partition_days(folder)]}

    def _locations(self, kind: str, version: dict) -> list[str]:
        return [
            self._version_folder(kind, version["number"]).uri(f"{_DAY_COLUMN}={day}")
            for day in version.get(kind, ())
        ]


def _filter_versions_by_day(
    versions: Sequence[dict], days: Iterable[datetime.date | str]
) -> list[dict]:
    """Prune the index entries of an ``HourlyTable`` to the given days, dropping entries with no partitions left."""
    target_days = set(map(str, days))
    kinds = ("rows", "keys")
    pruned = [
        entry
        | {
            kind: sorted(target_days.intersection(entry.get(kind, ())))
            for kind in kinds
        }
        for entry in versions
    ]
    return [version for version in pruned if version["rows"] or version["keys"]]
