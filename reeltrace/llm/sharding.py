"""Hash sharding with fixed virtual slots, using only built-in Spark operators.

Each record is permanently assigned to one of a few thousand slots by the hash of its text. A small persisted map
assigns each slot to as few shards as possible: one, unless the slot is skewed by a heavily duplicated text. Rebalancing
updates that map, so only records in reassigned slots change shards.
"""

import heapq
import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reeltrace.errors import ConfigurationError
from reeltrace.llm.corpus import typed_literal, create_literal_table, read_table
from reeltrace.storage.scratch import materialize, scratch_folder
from reeltrace.storage.versions import Versions, publish

SHARDS = 24
VIRTUAL_SLOTS = 4096
MAX_VIRTUAL_SLOTS = 1 << 20
RECORD_HEADER_BYTES = 8

# Rebalancing stops once the largest and smallest shards differ by at most this fraction of the mean size.
TOLERANCE = 0.01

_MAP_SCHEMA = "shards: int, shard_of: array<int>, cuts: array<array<long>>"


@dataclass(frozen=True)
class SlotMap:
    """Mapping from virtual slots to shards.

    A slot too large for one shard is split across several. Each entry in ``cuts`` is ``[slot, offset, shard]`` and
    assigns the slot's records from that offset onward to that shard. There are fewer cuts than shards.
    """

    shards: int
    shard_of: list[int]
    cuts: list[list[int]]

    def virtual_slot(self) -> Column:
        """Return the slot of a record from ``measure_records``. It depends only on the record's text."""
        return F.pmod("text_hash", F.lit(len(self.shard_of))).cast("int")

    def offset(self) -> Column:
        """Return a record's offset in its slot. Duplicate texts are adjacent, so a cut splits at most one group."""
        slots = len(self.shard_of)
        return F.shiftrightunsigned("text_hash", 32) * slots + F.pmod(
            F.xxhash64("doc_id"), F.lit(slots)
        )

    def shard(self) -> Column:
        """Return the shard of a record from ``measure_records``."""
        slot_splits = F.get(
            typed_literal(self.homes(), "array<array<array<long>>>"),
            self.virtual_slot(),
        )
        return F.element_at(
            F.filter(slot_splits, lambda split: split[0] <= self.offset()), -1
        )[1].cast("int")

    def homes(self) -> list[list[list[int]]]:
        """Return each slot's splits as ``[start_offset, shard]`` pairs."""
        splits = [[[0, shard]] for shard in self.shard_of]
        for slot, offset, shard in self.cuts:
            splits[slot].append([offset, shard])
        return splits


class SlotMapStore:
    """Versioned storage for a slot map, under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._versions = Versions(spark, folder)

    def versions(self) -> list[int]:
        """Return the stored version numbers, oldest first."""
        return [version.number for version in self._versions.live()]

    def load(self, version_number: int | None = None) -> SlotMap:
        """Load the given version of the slot map, defaulting to the latest."""
        folders = {version.number: version.uri for version in self._versions.live()}
        folder = (
            self._versions.latest().uri
            if version_number is None
            else folders[version_number]
        )
        return SlotMap(**self._spark.read.parquet(folder).first().asDict())

    def rebalance(
        self, records: DataFrame, shards: int = SHARDS, slots: int = VIRTUAL_SLOTS
    ) -> SlotMap:
        """Rebalance the latest map for ``records`` and ``shards``, saving a new version if it changes.

        ``records`` is the output of ``measure_records``. ``slots`` applies only to the first version. Each slot is
        divided into the fewest even splits that fit the mean shard size. Splits move one at a time, so shard sizes end
        up within ``TOLERANCE`` or one split of each other. Ties go to the lower slot and shard.
        """
        base = self.load() if self.versions() else None
        slots = len(base.shard_of) if base else slots
        if not 0 < shards <= slots <= MAX_VIRTUAL_SLOTS:
            raise ConfigurationError(
                f"{shards} shards need between that many and {MAX_VIRTUAL_SLOTS} virtual slots"
            )
        updated = _rebalance_slot_map(
            base or SlotMap(shards, [slot % shards for slot in range(slots)], []),
            records,
            shards,
        )
        if updated != base:
            with self._versions.draft() as folder:
                create_literal_table(
                    self._spark, [vars(updated)], _MAP_SCHEMA
                ).write.parquet(folder)
        return updated


def measure_records(docs: DataFrame) -> DataFrame:
    """Compute and materialize ``size``, ``text_crc32`` and ``text_hash`` for each row of ``docs(doc_id, text)``.

    The size is the UTF-8 byte length of the text plus a header. Null texts are treated as empty.
    """
    return materialize(docs.select("doc_id", *_measurement_columns()))


def place_records(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``virtual_slot``, ``shard`` and ``position`` to the output of ``measure_records``.

    Positions are zero-based and contiguous within each shard. Rows with null or duplicate ids are kept, and identical
    rows get consecutive positions. Skewed slots are salted with a ``lane`` column, so no window partition is much
    larger than an average slot.
    """
    slots = len(slot_map.shard_of)
    assigned = records.withColumns(
        {"virtual_slot": slot_map.virtual_slot(), "shard": slot_map.shard()}
    )
    row_counts = dict(assigned.groupBy("virtual_slot").count().collect())
    avg_rows = 1 + sum(row_counts.values()) // slots
    n_salts = typed_literal(
        [1 + row_counts.get(slot, 0) // (2 * avg_rows) for slot in range(slots)],
        "array<long>",
    )
    salted = assigned.withColumn(
        "lane",
        F.floor(slot_map.offset() % slots * F.get(n_salts, "virtual_slot") / slots),
    )

    # Lanes and splits are both offset ranges, so the number of groups is at most a small multiple of the slot count.
    group_keys = ["shard", "virtual_slot", "lane"]
    preceding_rows = F.sum("count").over(
        Window.partitionBy("shard").orderBy("virtual_slot", "lane")
    ) - F.col("count")
    offsets = (
        salted.groupBy(*group_keys)
        .count()
        .select(*group_keys, preceding_rows.alias("ahead"))
    )
    row_number = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy("doc_id", "text_hash")
    )
    return salted.join(F.broadcast(offsets), group_keys).select(
        *records.columns,
        "virtual_slot",
        "shard",
        (F.col("ahead") + row_number - 1).alias("position"),
    )


def assign_shards(
    docs: DataFrame, folder: str, shards: int = SHARDS, slots: int = VIRTUAL_SLOTS
) -> DataFrame:
    """Rebalance the slot map in ``folder`` for ``docs(doc_id, text)`` and assign shards with ``place_records``.

    Other columns are ignored. A text larger than the mean shard size gets an almost dedicated shard. Empty input
    produces a map with evenly distributed slots and an empty result.
    """
    records = measure_records(docs)
    return place_records(
        records,
        SlotMapStore(docs.sparkSession, folder).rebalance(records, shards, slots),
    )


def write_shards(docs: DataFrame, slot_map: SlotMap, output: str) -> DataFrame:
    """Publish ``docs`` to ``output`` partitioned by ``shard``, replacing any existing column of that name."""
    nested = docs.drop("shard").select(
        F.struct("*").alias("record"), "doc_id", *_measurement_columns()
    )
    sharded = nested.select("record.*", slot_map.shard().alias("shard"))
    return publish(sharded.hint("rebalance", "shard"), output, "shard")


def balanced_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each document to one of 24 shards balanced by byte size, with its position in the shard as ``slot``."""
    assigned = assign_shards(
        read_table(spark, data_dir, "documents"),
        output or scratch_folder(spark, "slot-map"),
    )
    return assigned.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "int(NULL) AS grown_shard",
        "virtual_slot",
    )


def _measurement_columns() -> list[Column]:
    content = F.coalesce("text", F.lit("")).cast("binary")
    return [
        (F.octet_length(content).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.xxhash64(content).alias("text_hash"),
    ]


def _rebalance_slot_map(slot_map: SlotMap, records: DataFrame, shards: int) -> SlotMap:
    """Rebalance ``slot_map`` for ``records`` and ``shards``. A slot's nth split starts on its previous shard."""
    splits, initial_shards = [], []
    for slot, (sizes, previous) in enumerate(
        zip(_part_sizes(slot_map, records, shards), slot_map.homes(), strict=True)
    ):
        previous_shards = itertools.chain(
            (shard for _, shard in previous), itertools.repeat(shards)
        )
        splits += [(slot, offset, size) for offset, size in sizes.items()]
        initial_shards += itertools.islice(previous_shards, len(sizes))
    new_shards = _balance_shards(initial_shards, [size for *_, size in splits], shards)
    assigned = [
        [slot, offset, shard]
        for (slot, offset, _), shard in zip(splits, new_shards, strict=True)
    ]
    return SlotMap(
        shards,
        [shard for _, offset, shard in assigned if not offset],
        [cut for cut in assigned if cut[1]],
    )


def _part_sizes(
    slot_map: SlotMap, records: DataFrame, shards: int
) -> list[dict[int, int]]:
    """Return each slot's splits as a mapping from start offset to size in bytes."""
    slot_records = records.select(
        slot_map.virtual_slot().alias("slot"), slot_map.offset().alias("offset"), "size"
    )
    totals = dict(slot_records.groupBy("slot").sum("size").collect())
    capacity = -(-sum(totals.values()) // shards)
    sizes = [{0: totals.get(slot, 0)} for slot in range(len(slot_map.shard_of))]

    # Duplicates of a text span at most as many offsets as there are slots, which bounds the window partition size.
    slot_window = Window.partitionBy("slot")
    skewed = slot_records.where(
        F.col("slot").isin([slot for slot, total in totals.items() if total > capacity])
    )
    skewed = skewed.groupBy("slot", "offset").agg(F.sum("size").alias("size"))
    total = F.sum("size").over(slot_window)
    running_total = F.sum("size").over(slot_window.orderBy("offset"))
    skewed = skewed.withColumns(
        {
            "part": F.floor(
                (running_total - F.col("size") / 2) / total * F.ceil(total / capacity)
            ),
            "first": F.when(running_total > F.col("size"), F.col("offset")).otherwise(
                0
            ),
        }
    )
    for slot, _, offset, size in sorted(
        skewed.groupBy("slot", "part").agg(F.min("first"), F.sum("size")).collect()
    ):
        sizes[slot][offset] = size
    return sizes


def _balance_shards(assignments: list[int], sizes: list[int], shards: int) -> list[int]:
    """Place unassigned slots and splits, then greedily move one at a time to the smallest shard while it helps."""
    assignments = list(assignments)
    slots_by_shard: list[set[int]] = [set() for _ in range(shards)]
    loads = [0] * shards

    def assign_slot(slot: int, shard: int) -> None:
        assignments[slot] = shard
        slots_by_shard[shard].add(slot)
        loads[shard] += sizes[slot]

    unassigned = [slot for slot, shard in enumerate(assignments) if shard >= shards]
    for slot, shard in enumerate(assignments):
        if shard < shards:
            assign_slot(slot, shard)
    load_heap = sorted(
        (load, len(slots_by_shard[shard]), shard) for shard, load in enumerate(loads)
    )
    for slot in sorted(unassigned, key=lambda slot: -sizes[slot]):
        shard = load_heap[0][-1]
        assign_slot(slot, shard)
        heapq.heapreplace(load_heap, (loads[shard], len(slots_by_shard[shard]), shard))

    mean_load = sum(sizes) / shards
    while True:
        target, *sources = sorted(range(shards), key=loads.__getitem__)
        for source in reversed(sources):
            imbalance = loads[source] - loads[target]
            candidates = [
                slot for slot in slots_by_shard[source] if 0 < sizes[slot] < imbalance
            ]
            if candidates and imbalance > TOLERANCE * mean_load:
                break
        else:
            return assignments
        # Aim for the mean load to avoid overshooting and having to move data back to the source shard.
        ideal_size = min(loads[source] - mean_load, mean_load - loads[target])
        slot = min(candidates, key=lambda slot: (abs(sizes[slot] - ideal_size), slot))
        slots_by_shard[source].remove(slot)
        loads[source] -= sizes[slot]
        assign_slot(slot, target)
