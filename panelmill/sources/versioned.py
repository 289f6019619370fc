"""A persistent, versioned Parquet table with atomic commits.

Rows are always written to new folders, called parts. A change is committed by creating a small
commit file that lists the current parts, so a failed job leaves the table unchanged and readers of
earlier versions are unaffected. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelmill.functions.columns import named
from panelmill.paths import Location, SharedPath
from panelmill.workspace import create_local_table

MAX_OVERRIDES = 16
MAX_APPENDED_PARTS = 16


@dataclass(frozen=True)
class Commit:
    """A table version: the ``base`` parts, with ``overrides`` applied in order as upserts."""

    schema: str
    key: list[str]
    precedence: str | None
    base: list[str] = field(default_factory=list)
    overrides: list[str] = field(default_factory=list)
    note: dict = field(default_factory=dict)


class VersionedTable:
    """A versioned table stored under ``root``.

    Every write accepts a ``note`` of a few JSON values, stored as commit metadata. Jobs use it to
    checkpoint their progress. ``key`` and ``precedence`` are saved with the first version, so an
    existing table can be opened by its ``root`` alone.

    Args:
        key: The non-null columns that upserts match on.
        precedence: The column that resolves conflicts between rows with the same key: the highest
            value is kept. If omitted, the last write wins.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: Location,
        key: Sequence[str] = (),
        precedence: str | None = None,
    ):
        self.spark = spark
        self.root = SharedPath(spark, root)
        self.key = list(key)
        self.precedence = precedence

    @property
    def version(self) -> int:
        """The number of commits, found by binary search because a stream can create very many."""
        bound = 1
        while self._commit_file(bound).exists():
            bound *= 2
        return bisect_left(
            range(1, bound), True, key=lambda v: not self._commit_file(v).exists()
        )

    @property
    def note(self) -> dict:
        """The note of the latest commit."""
        version = self.version
        return self._commit(version).note if version else {}

    def notes(self) -> Iterator[dict]:
        """Iterate over the notes of all commits, oldest first."""
        return (self._commit(version).note for version in range(1, self.version + 1))

    def read(self, version: int | None = None) -> DataFrame:
        """Read the snapshot at ``version`` (default: latest). Later commits do not affect it."""
        return self._rows(self._commit(self.version if version is None else version))

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        if not self.version:
            self._publish(self._empty(schema))

    def replace(self, df: DataFrame, **note: object) -> None:
        """Overwrite the table with ``df``. The schema may differ from the previous version's."""
        self.replace_with_part(self.stage(df), df.schema, **note)

    def append(
        self, df: DataFrame, order_by: Sequence[str] = (), **note: object
    ) -> None:
        """Append ``df`` to a table without a key.

        Small parts are compacted as they accumulate and sorted by ``order_by``, so that filters on
        those columns can skip most files.
        """
        current = self._current(df.schema)
        if current.key:
            raise ValueError(f"{self.root} has a key; upsert the rows instead")
        parts = [*current.base, self.stage(df)]
        if len(parts) > MAX_APPENDED_PARTS:
            parts = self._merge_smallest(parts, _parse_schema(current), order_by)
        self._publish(replace(current, base=parts, note=note))

    def upsert(self, df: DataFrame, **note: object) -> None:
        """Upsert ``df``, replacing all rows with matching keys. Other rows are not rewritten."""
        self.upsert_part(self.stage(df), df.schema, **note)

    def stage(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write ``df`` as an uncommitted part and return its name."""
        part = f"parts/{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(str(self.root / part))
        return part

    def read_parts(self, parts: Sequence[str], schema: StructType) -> DataFrame:
        """Read the given parts, whether committed or not."""
        if not parts:
            return create_local_table(self.spark, [], schema)
        paths = [(self.root / part).literal_glob for part in parts]
        return self.spark.read.schema(schema).parquet(*paths)

    def replace_with_part(self, part: str, schema: StructType, **note: object) -> None:
        """Overwrite the table with a previously staged part. See :meth:`replace`."""
        self._publish(replace(self._empty(schema), base=[part], note=note))

    def upsert_part(self, part: str, schema: StructType, **note: object) -> None:
        """Upsert a previously staged part. See :meth:`upsert`."""
        current = self._current(schema)
        if not current.key:
            raise ValueError(f"{self.root} has no key; append the rows instead")
        if current.base:
            commit = replace(current, overrides=[*current.overrides, part], note=note)
        else:
            commit = replace(current, base=[part], note=note)
        self._publish(
            self._compacted(commit) if len(commit.overrides) > MAX_OVERRIDES else commit
        )

    def _merge_smallest(
        self, parts: Sequence[str], schema: StructType, order_by: Sequence[str]
    ) -> list[str]:
        """Compact the smallest parts until the next exceeds their total size, to limit rewrites."""
        by_size = sorted(((self.root / part).size(), part) for part in parts)
        sizes, parts = zip(*by_size, strict=True)
        count = next(
            (n for n in range(2, len(parts)) if sizes[n] > sum(sizes[:n])), len(parts)
        )
        merged = self.read_parts(parts[:count], schema)
        return [
            *parts[count:],
            self.stage(merged.orderBy(*order_by) if order_by else merged),
        ]

    def _compacted(self, commit: Commit) -> Commit:
        """Compact the overrides into one part, or into the base once they reach half its size."""
        base_size, overrides_size = (
            sum((self.root / part).size() for part in parts)
            for parts in (commit.base, commit.overrides)
        )
        if 2 * overrides_size >= base_size:
            return replace(commit, base=[self.stage(self._rows(commit))], overrides=[])
        return replace(
            commit,
            overrides=[self.stage(_merge_parts(self._overrides(commit), commit))],
        )

    def _rows(self, commit: Commit) -> DataFrame:
        """Read the commit's base parts and apply its overrides.

        While the overrides are small, Spark broadcasts their keys and avoids shuffling the base.
        """
        base = self.read_parts(commit.base, _parse_schema(commit))
        if not commit.overrides:
            return base
        upserted_keys = self.read_parts(commit.overrides, base.schema).select(
            *commit.key
        )
        candidates = self._overrides(commit)
        if commit.precedence:
            candidates.insert(0, base.join(upserted_keys, commit.key, "left_semi"))
        unchanged = base.join(upserted_keys, commit.key, "left_anti")
        merged = _merge_parts(candidates, commit).unionByName(unchanged)
        return merged.select(*map(named, base.columns))

    def _overrides(self, commit: Commit) -> list[DataFrame]:
        return [
            self.read_parts([part], _parse_schema(commit)) for part in commit.overrides
        ]

    def _empty(self, schema: StructType) -> Commit:
        """Build an empty commit. An existing table keeps its original key and precedence."""
        version = self.version
        settings = self._commit(version) if version else self
        return Commit(schema.json(), settings.key, settings.precedence)

    def _current(self, schema: StructType) -> Commit:
        """Return the latest commit after validating ``schema`` against the table schema."""
        version = self.version
        commit = self._commit(version) if version else self._empty(schema)
        expected = _parse_schema(commit)
        if {f.simpleString() for f in expected} != {f.simpleString() for f in schema}:
            raise ValueError(
                f"{self.root} holds {expected.simpleString()}, not these columns"
            )
        return commit

    def _commit(self, version: int) -> Commit:
        file = self._commit_file(version)
        if not file.exists():
            raise FileNotFoundError(f"{self.root} has no version {version or 1}")
        return Commit(**json.loads(file.read_text()))

    def _publish(self, commit: Commit) -> None:
        self._commit_file(self.version + 1).create(json.dumps(asdict(commit)))

    def _commit_file(self, version: int) -> SharedPath:
        return self.root / f"commits/{version:010d}.json"


def _merge_parts(parts: list[DataFrame], commit: Commit) -> DataFrame:
    """Keep each key's top rows by precedence, then recency. ``parts`` must be in write order."""
    if len(parts) == 1:
        return parts[0]
    numbered = (
        df.withColumn("_part", F.lit(part_idx)) for part_idx, df in enumerate(parts)
    )
    sort_cols = [F.desc(name) for name in (commit.precedence, "_part") if name]
    rank = F.rank().over(Window.partitionBy(*commit.key).orderBy(*sort_cols))
    ranked = reduce(DataFrame.unionByName, numbered).withColumn("_rank", rank)
    return ranked.where(F.col("_rank") == 1).drop("_part", "_rank")


def _parse_schema(commit: Commit) -> StructType:
    return StructType.fromJson(json.loads(commit.schema))
