"""Sharding with fixed virtual slots and a versioned slot-to-shard map.

A record's slot is derived from its text hash and is independent of the shard count, so identical
texts are co-located. Rebalancing only updates the map, moving a small number of whole slots. The one
exception is a group of identical texts too large for a shard, which is salted by id across the slots.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhub.llm.frames import AliasedFrame, materialize_lookup_table, text_or_empty
from tallyhub.paths import SharedPath
from tallyhub.session import materialize, new_scratch_path

# Size of a record excluding its text.
RECORD_OVERHEAD_BYTES = 8

_MAP_FILE = "slot_map.json"
_BUCKETS_PER_SLOT = 32


@dataclass(frozen=True)
class SlotMap:
    """Slot-to-shard assignments, plus the hashes of the texts whose rows are salted by id."""

    version: int
    n_shards: int
    shard_of_slot: list[int]
    split_groups: list[int]


def load_slot_map(
    spark: SparkSession, map_dir: str, version: int | None = None
) -> SlotMap | None:
    """Load a slot map version (the latest by default), or return None if it does not exist."""
    version_dirs = SharedPath(spark, map_dir).subfolders_with(_MAP_FILE)
    version_dirs = [
        name
        for name in version_dirs
        if version is None or name == _version_folder(version)
    ]
    if not version_dirs:
        return None
    return SlotMap(
        **json.loads(
            SharedPath(spark, f"{map_dir}/{version_dirs[-1]}/{_MAP_FILE}").read_text()
        )
    )


def balance_shards(
    docs: DataFrame,
    n_shards: int,
    map_dir: str | None = None,
    n_slots: int = 8192,
    tolerance: float = 0.01,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> SlotMap:
    """Compute slot sizes and save a slot map that balances the shards by byte size.

    If ``map_dir`` already contains a map, it is updated and keeps its slot count: slots move only
    while two shards differ by more than ``tolerance`` times the mean. A changed map is saved as the
    next version, alongside the earlier ones. ``map_dir`` defaults to a new shared scratch directory.
    """
    spark = docs.sparkSession
    map_dir = map_dir or new_scratch_path(spark, "slot-map")
    current = load_slot_map(spark, map_dir) or SlotMap(0, 0, [-1] * n_slots, [])
    if not 0 < n_shards <= len(current.shard_of_slot):
        raise ValueError(
            f"n_shards must lie between 1 and {len(current.shard_of_slot)}"
        )

    records = materialize(
        _with_hash_and_size(AliasedFrame(docs), id_col, text_col).select(
            "id", "group", "size"
        )
    )
    target_bytes = (records.agg(F.sum("size")).first()[0] or 0) / n_shards
    groups = records.groupBy("group").agg(
        F.sum("size").alias("size"), F.count("*").alias("n")
    )
    # Safe to collect: fewer than n_shards groups can exceed the target shard size.
    oversized_groups = groups.filter(
        (F.col("size") > target_bytes) & (F.col("n") > 1)
    ).collect()
    split_groups = sorted(
        {*current.split_groups, *(row.group for row in oversized_groups)}
    )
    updated = replace(current, n_shards=n_shards, split_groups=split_groups)

    slot_bytes = np.zeros(len(current.shard_of_slot), np.int64)
    for slot, size in records.groupBy(_virtual_slot(updated)).sum("size").collect():
        slot_bytes[slot] = size
    shard_of_slot = rebalance(
        np.array(current.shard_of_slot), slot_bytes, n_shards, tolerance
    )
    updated = replace(updated, shard_of_slot=shard_of_slot.tolist())
    if updated != current:
        updated = replace(updated, version=current.version + 1)
        map_path = SharedPath(
            spark, f"{map_dir}/{_version_folder(updated.version)}/{_MAP_FILE}"
        )
        map_path.create_text(json.dumps(asdict(updated)))
    return updated


def rebalance(
    shard_of_slot: np.ndarray, slot_bytes: np.ndarray, n_shards: int, tolerance: float
) -> np.ndarray:
    """Place unassigned slots, largest first, then greedily move single slots to balance the shards."""
    assignments = np.where(shard_of_slot < n_shards, shard_of_slot, -1)
    loads = np.bincount(
        assignments[assignments >= 0], slot_bytes[assignments >= 0], n_shards
    )
    for slot in np.argsort(-slot_bytes, kind="stable"):
        if assignments[slot] < 0:
            # Assign empty slots round-robin so that future records are distributed evenly.
            assignments[slot] = loads.argmin() if slot_bytes[slot] else slot % n_shards
            loads[assignments[slot]] += slot_bytes[slot]

    while np.ptp(loads) > tolerance * loads.mean():
        least_loaded = loads.argmin()
        # Score each move by how much it would reduce the sum of squared loads.
        gains = slot_bytes * (
            loads[assignments] - loads[least_loaded] - slot_bytes
        ).astype(float)
        gains[loads[assignments] <= loads.mean()] = 0
        slot = gains.argmax()
        if gains[slot] <= 0:
            break
        loads[[assignments[slot], least_loaded]] += [
            -slot_bytes[slot],
            slot_bytes[slot],
        ]
        assignments[slot] = least_loaded
    return assignments


def assign_shards(
    docs: DataFrame, slot_map: SlotMap, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Add ``size``, ``virtual_slot``, ``shard`` and ``position`` (zero-based within each shard).

    Null text is treated as empty. Every row gets a shard and a position, including duplicates and
    rows with a null id. Existing columns with these names are replaced.
    """
    aliased = AliasedFrame(docs)
    assigned = _with_slot_and_shard(aliased, slot_map, id_col, text_col)
    # Number rows within small hash buckets of each slot (``lane``), so no task sorts a whole shard.
    assigned = assigned.withColumn(
        "lane", F.pmod(F.hash("id"), F.lit(_BUCKETS_PER_SLOT))
    )
    bucket_keys = ["virtual_slot", "lane"]
    bucket_counts = assigned.groupBy("shard", *bucket_keys).count()
    offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy(*bucket_keys)
    ) - F.col("count")
    bucket_offsets, _ = materialize_lookup_table(
        bucket_counts.select(*bucket_keys, offset.alias("start"))
    )
    row_idx = (
        F.row_number().over(Window.partitionBy(*bucket_keys).orderBy("id", "group")) - 1
    )
    numbered = assigned.join(bucket_offsets, bucket_keys).withColumn(
        "position", F.col("start") + row_idx
    )
    return aliased.restore(numbered, "size", "virtual_slot", "shard", "position")


def find_moved_rows(
    docs: DataFrame,
    old_map: SlotMap,
    new_map: SlotMap,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that change shard under the new map, with ``old_shard`` and ``shard``."""
    aliased = AliasedFrame(docs)
    assigned = _with_slot_and_shard(aliased, new_map, id_col, text_col).withColumn(
        "old_shard", _shard(old_map)
    )
    return aliased.restore(assigned.filter("old_shard != shard"), "old_shard", "shard")


def write_shards(assigned: DataFrame, folder: str) -> None:
    """Write the result of :func:`assign_shards` as Parquet, partitioned by shard."""
    partitioned = assigned.repartitionByRange("shard", "position")
    partitioned.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(folder)


def _version_folder(version: int) -> str:
    return f"version={version:09d}"


def _with_hash_and_size(aliased: AliasedFrame, id_col: str, text_col: str) -> DataFrame:
    text = text_or_empty(aliased[text_col])
    size = F.octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES
    return aliased.rows.withColumns(
        {"id": aliased[id_col], "group": F.xxhash64(text), "size": size}
    )


def _with_slot_and_shard(
    aliased: AliasedFrame, slot_map: SlotMap, id_col: str, text_col: str
) -> DataFrame:
    assignment_cols = {
        "virtual_slot": _virtual_slot(slot_map),
        "shard": _shard(slot_map),
    }
    return _with_hash_and_size(aliased, id_col, text_col).withColumns(assignment_cols)


def _virtual_slot(slot_map: SlotMap) -> Column:
    text_hash = F.col("group")
    key = F.when(
        text_hash.isin(slot_map.split_groups), F.xxhash64(text_hash, "id")
    ).otherwise(text_hash)
    return F.pmod(key, F.lit(len(slot_map.shard_of_slot))).cast("int")


def _shard(slot_map: SlotMap) -> Column:
    shard_lookup = F.split(F.lit(",".join(map(str, slot_map.shard_of_slot))), ",").cast(
        "array<int>"
    )
    return F.get(shard_lookup, _virtual_slot(slot_map))
