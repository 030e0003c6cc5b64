"""Output tables stored as directories of immutable revisions.

Every write goes to a new directory and is committed once its schema file exists. As a result,
an interrupted job leaves the previous state readable, a job can read the table it overwrites,
and no files are ever deleted. Each table assumes a single writer at a time.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhub.model import NotFoundError
from tallyhub.operators.grouping import (
    get_latest_per_key,
    materialize_join_keys,
    build_pushdown_filter,
    skew_join,
)
from tallyhub.paths import SharedPath
from tallyhub.session import (
    NO_SUCCESS_MARKER_OPTIONS,
    new_scratch_path,
    get_shuffle_partitions,
)
from tallyhub.sinks.layout import STORED_TABLES, TableLayout

_SCHEMA_FILE = "_schema.json"


class Revision(NamedTuple):
    """A committed write. Its directory is named after its fields, joined by dashes."""

    number: str
    mode: str
    shards: str
    attempt: str
    tag: str

    @property
    def name(self) -> str:
        return "-".join(self)


def _n_shards() -> Column:
    """Extract the shard count from a stored row's revision name."""
    return F.split("revision", "-")[Revision._fields.index("shards")].cast("int")


class Store:
    """A folder of output tables; without a root, a new one under ``spark.checkpoint.dir``.

    With a ``tag``, each table takes one write under that tag and ignores repeats of it. Streams
    tag each micro-batch, which makes a replayed batch harmless.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, tag: str = ""):
        self.spark = spark
        self.root = str(root or new_scratch_path(spark, "store")).rstrip("/")
        self.tag = tag

    def __getitem__(self, name: str) -> Table:
        return Table(self.spark, f"{self.root}/{name}", STORED_TABLES[name], self.tag)

    def tagged(self, tag: str) -> Store:
        return Store(self.spark, self.root, tag)


class Table:
    """A stored table. Each write returns the written rows, read back from storage."""

    def __init__(
        self, spark: SparkSession, path: str, layout: TableLayout, tag: str = ""
    ):
        self.spark = spark
        self.path = path
        self.layout = layout
        self.key = list(layout.key)
        self.tag = tag

    def gathered(self) -> Table:
        """Return this table with rebalancing off, for balanced input mostly clustered by key."""
        return Table(
            self.spark, self.path, self.layout._replace(gathered=True), self.tag
        )

    def exists(self) -> bool:
        return bool(self._revisions())

    def folders(self) -> list[str]:
        """Return the directories of the active revisions, oldest first."""
        return [self._folder(revision) for revision in self._live()]

    def obsolete_folders(self) -> list[str]:
        """Return the directories superseded by a later overwrite, which can be expired."""
        active = self._live()
        return [
            self._folder(revision)
            for revision in self._revisions()
            if revision not in active
        ]

    def read(
        self, among: DataFrame | None = None, nearby: Column | None = None
    ) -> DataFrame:
        """Read the current rows, optionally restricted to the keys in ``among``.

        Shards and row groups that contain none of those keys are pruned.
        ``nearby`` is an optional precomputed :func:`build_pushdown_filter` for the first key column.
        """
        if among is None:
            return self._current("true" if nearby is None else nearby)
        nearby = build_pushdown_filter(among, self.key[0]) if nearby is None else nearby
        return self._current(nearby & self.in_shards_of(among), among)

    def lookup(self, *key_values: object) -> DataFrame:
        """Read the current rows for a single key, pruning other shards and row groups."""
        schema = self._schema(self._live())
        key_literals = [
            F.lit(value).cast(schema[name].dataType)
            for name, value in zip(self.key, key_values, strict=True)
        ]
        condition = F.lit(True)
        for name, value in zip(self.key, key_literals):
            condition &= F.col(name).eqNullSafe(value)
        if self.layout.sharded:
            condition &= F.col("shard") == F.pmod(F.hash(*key_literals), _n_shards())
        return self._current(condition)

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Replace the whole table."""
        return self._write(df, "overwrite")

    def append(self, df: DataFrame) -> DataFrame:
        """Append rows, keeping all existing ones."""
        return self._write(df, "append")

    def upsert(self, df: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Replace all rows for the keys in ``df``, without rewriting other keys.

        Keys that appear in ``replacing`` but not in ``df`` are deleted.
        """
        if replacing is not None and self.exists():
            tombstones = (
                replacing.select(*self.key)
                .distinct()
                .withColumn("_removed", F.lit(True))
            )
            df = df.unionByName(tombstones, allowMissingColumns=True)
        return self._write(df, "upsert")

    def delete(self, keys: DataFrame) -> None:
        """Delete the rows for the given keys. This is a no-op if the table does not exist."""
        if self.exists():
            self.upsert(self.read().limit(0), replacing=keys)

    def accumulate(
        self, df: DataFrame, *id_cols: str, nearby: Column | None = None
    ) -> DataFrame:
        """Append rows that are new by key and ``id_cols``; return all rows for the keys in ``df``."""
        if not self.exists():
            return self.append(df)
        nearby = build_pushdown_filter(df, self.key[0]) if nearby is None else nearby
        join_keys = [*self.key, *id_cols]
        self.append(
            skew_join(df, self._current(nearby).select(*join_keys), join_keys, "anti")
        )
        return self._current(nearby, df)

    def compact(self) -> None:
        """Compact all active revisions into one to avoid merging them on read."""
        if len(self._live()) < 2:
            return
        df = self.read()
        sort_cols = [*self.key, *self.layout.order]
        if self.key and not self.layout.sharded:
            df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        self.overwrite(df)

    def in_shards_of(self, keys: DataFrame) -> Column:
        """Build a filter for the shards that ``keys`` hash to. Shard counts can vary by revision."""
        if not self.layout.sharded:
            return F.lit(True)
        shard_counts = sorted({int(revision.shards) for revision in self._live()})
        shard_ids = keys.agg(
            *[F.collect_set(F.pmod(F.hash(*self.key), F.lit(n))) for n in shard_counts]
        )
        predicates = [
            (_n_shards() == n) & F.col("shard").isin(ids)
            for n, ids in zip(shard_counts, shard_ids.first())
        ]
        return reduce(or_, predicates)

    def _folder(self, revision: Revision) -> str:
        return f"{self.path}/revision={revision.name}"

    def _revisions(self) -> list[Revision]:
        names = SharedPath(self.spark, self.path).subfolders_with(_SCHEMA_FILE)
        return [
            Revision(*name.removeprefix("revision=").split("-", 4)) for name in names
        ]

    def _live(self) -> list[Revision]:
        active = []
        for revision in self._revisions():
            if revision.mode == "overwrite":
                active.clear()
            active.append(revision)
        return active

    def _schema(self, revisions: list[Revision]) -> StructType:
        if not revisions:
            raise NotFoundError(f"nothing has been written to {self.path}")
        schema_file = SharedPath(
            self.spark, f"{self._folder(revisions[-1])}/{_SCHEMA_FILE}"
        )
        return StructType.fromJson(json.loads(schema_file.read_text()))

    def _current(
        self,
        condition: Column | str = "true",
        among: DataFrame | None = None,
        revisions: list[Revision] | None = None,
    ) -> DataFrame:
        """Read ``revisions``, by default the active ones. Both filters must depend only on the key."""
        revisions = revisions or self._live()
        schema = self._schema(revisions)
        columns = [f"`{name}`" for name in schema.fieldNames()]
        schema.add("_removed", "boolean").add("revision", "string").add(
            "shard", "integer"
        )
        folders = [self._folder(revision) for revision in revisions]
        df = self.spark.read.load(
            folders, self.layout.format, schema, basePath=self.path
        )
        df = df.filter(condition)
        if among is not None:
            df = skew_join(df, among.select(*self.key).distinct(), self.key, "semi")
        upsert_revisions = [
            revision.name for revision in revisions[1:] if revision.mode == "upsert"
        ]
        if upsert_revisions:
            df = self._without_replaced(df, upsert_revisions)
        return df.filter("_removed IS NULL").selectExpr(*columns)

    def _without_replaced(
        self, df: DataFrame, upsert_revisions: list[str]
    ) -> DataFrame:
        if self.layout.unique:
            return get_latest_per_key(
                df, self.key, ["revision", F.col("_removed").isNull()]
            )
        # Aggregate the revision number: max() on the string name would force a sort-based aggregation.
        revision_number = F.substring_index("revision", "-", 1).cast("int")
        latest_upserts = df.filter(F.col("revision").isin(upsert_revisions)).groupBy(
            *self.key
        )
        latest_upserts = latest_upserts.agg(F.max(revision_number).alias("_since"))
        if self.layout.sharded:
            latest_upserts = materialize_join_keys(latest_upserts)
        joined = skew_join(df, latest_upserts, self.key, "left")
        return joined.filter(F.isnull("_since") | (revision_number >= F.col("_since")))

    def _write(self, df: DataFrame, mode: str) -> DataFrame:
        history = self._revisions()
        already_committed = [
            revision for revision in history if self.tag and revision.tag == self.tag
        ]
        if already_committed:
            return self._current(revisions=already_committed)

        revision_number = int(history[-1].number) + 1 if history else 1
        n_shards = get_shuffle_partitions(self.spark) if self.layout.sharded else 0
        revision = Revision(
            f"{revision_number:09d}",
            mode,
            str(n_shards),
            uuid.uuid4().hex[:8],
            self.tag,
        )
        schema = StructType([field for field in df.schema if field.name != "_removed"])

        partition_cols = []
        if self.layout.sharded:
            if not self.layout.gathered:
                # Rebalancing clusters each key into few files while splitting skewed keys across tasks.
                df = df.hint("rebalance", *self.key)
            df = df.withColumn("shard", F.pmod(F.hash(*self.key), F.lit(n_shards)))
            partition_cols = ["shard"]
        if self.key and not self.layout.presorted:
            df = df.sortWithinPartitions(*partition_cols, *self.key, *self.layout.order)
        folder = self._folder(revision)
        df.write.save(
            folder,
            self.layout.format,
            partitionBy=partition_cols,
            **NO_SUCCESS_MARKER_OPTIONS,
        )
        SharedPath(self.spark, f"{folder}/{_SCHEMA_FILE}").create_text(schema.json())
        return self._current(revisions=[revision])
