"""Mix data sources to target weights using a multivariate hypergeometric splitting tree.

Each source's documents are hashed into small blocks. The source's target determines an exact
*quota* of block draws: every block once per full epoch, plus the first few blocks for the partial
epoch, the last of which is only partly used. A binary tree splits these quotas across the shards.
Each split is a single multivariate hypergeometric sample, which is equivalent to slicing a uniform
global shuffle of all draws without performing that shuffle. Each shard then reads its own range of
a permutation of each source's draws and shuffles its documents locally.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import count, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelclock.errors import SettingsError
from parcelclock.llm.tables import create_literal_df, materialise_for_join
from parcelclock.llm.words import word_count
from parcelclock.operators.columns import require_columns
from parcelclock.operators.ordering import sort_with_position, add_running_totals
from parcelclock.runtime import materialize, choose_task_count

Source = str | None

BLOCK_DOCUMENTS = 32
SHARD_WORDS = 1 << 24
_MIN_SHARDS = 16
_LEVELS_PER_PASS = 6

# NumPy's sampler needs a population under one billion, so blocks grow to cap the number of draws.
_MAX_DRAWS = 500_000_000

_TREE_NODE_SCHEMA = "shard int, shards int, firsts array<long>, quotas array<long>"


@dataclass(frozen=True)
class Mix:
    """The mixed dataset and metadata about its inputs.

    ``draws`` holds each sampled copy as the struct ``row``, with its ``shard`` and ``epoch``. Each
    partition is one shard, in random order. ``inputs`` holds ``doc_id, size, source_size, target``
    for every input row, whether or not it was sampled.
    """

    draws: DataFrame
    inputs: DataFrame

    @property
    def documents(self) -> DataFrame:
        """The sampled rows with their original schema. When written, each file is one shard."""
        return self.draws.select("row.*")


def allocate_budget(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_epochs: float,
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight, capping each source at ``max_epochs`` times its size.

    Any excess over a cap is redistributed to the other sources in proportion to their weights.
    """
    remaining_budget = Fraction(total)
    remaining_weight = sum(Fraction(weights[source]) for source in sizes)
    targets = {}
    for source in sorted(
        sizes, key=lambda source: sizes[source] / Fraction(weights[source])
    ):
        weight = Fraction(weights[source])
        targets[source] = min(
            remaining_budget * weight / remaining_weight,
            sizes[source] * Fraction(max_epochs),
        )
        remaining_budget = remaining_budget - targets[source]
        remaining_weight = remaining_weight - weight
    return targets


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float],
    *,
    share: float = 1.0,
    max_epochs: float = 3,
    shards: int | None = None,
    seed: int = 0,
    block_documents: int = BLOCK_DOCUMENTS,
) -> Mix:
    """Sample ``share`` times the word count of ``docs``, split across sources by ``weights``.

    Documents are never truncated and keep all their columns, so a source can miss its target by up
    to half a document. The result is deterministic and independent of the input partitioning.

    A document's size is its word count, or 0 if its text is null or empty. Use the key ``None`` for
    the null source. Sources with no weight or no words are excluded. Within a source, rows with the
    same id (including null) are selected or skipped together. Empty input produces no rows.
    """
    if (
        min(share, max_epochs, *weights.values()) < 0
        or min(block_documents, shards or 1) < 1
    ):
        raise SettingsError(
            "weights, share and epochs cannot be negative, nor counts below 1"
        )
    require_columns(docs, ["doc_id", "source", "text"], "the table of documents")
    spark = docs.sparkSession
    doc_hash = F.xxhash64(F.lit(seed), "doc_id").alias("lot")
    source = F.col("source").cast("string")
    doc_metadata = materialize(
        docs.select("doc_id", source, doc_hash, word_count("text").alias("size"))
    )
    plans = _plan_sources(doc_metadata, weights, share, max_epochs, block_documents)
    plans_df = create_literal_df(
        spark, map(_SourcePlan.as_row, plans), _SourcePlan.COLUMNS
    )
    doc_metadata = _assign_blocks(doc_metadata, plans_df)

    boundary_blocks = materialize(_find_boundary_blocks(doc_metadata))
    partial_epoch_blocks = dict(
        boundary_blocks.select("number", F.col("block") + 1).collect()
    )
    quotas = [
        plan.epochs * plan.blocks + partial_epoch_blocks.get(plan.number, 0)
        for plan in plans
    ]
    shards = shards or max(
        _MIN_SHARDS, math.ceil(sum(p.target for p in plans) / SHARD_WORDS)
    )
    draws = _draw_blocks(split_quotas(spark, quotas, shards, seed), plans, quotas)
    draws = materialise_for_join(
        draws.join(boundary_blocks, ["number", "block", "epoch"], "left")
    )

    mixed_df = (
        _assign_blocks(
            docs.select(F.struct("*").alias("row"), source, doc_hash), plans_df
        )
        .join(draws, ["number", "block"])
        .filter(F.col("lots").isNull() | F.array_contains("lots", F.col("lot")))
        .select(
            "row", "shard", "epoch", F.xxhash64("lot", "epoch", "number").alias("turn")
        )
        .repartitionById(shards, "shard")
        .sortWithinPartitions("turn")
    )
    return Mix(
        mixed_df,
        doc_metadata.select("doc_id", "size", "source_size", "target").fillna(
            0, "target"
        ),
    )


def split_quotas(
    spark: SparkSession, quotas: list[int], shards: int, seed: int
) -> DataFrame:
    """Split each quota across the shards, returning ``shard, number, first, draws``.

    The ranges starting at ``first`` with length ``draws`` cover ``quotas[number]`` without overlap,
    and shard totals differ by at most one. Each pass expands a few levels of the tree, with the
    subtrees distributed across tasks.
    """
    nodes = create_literal_df(
        spark, [(0, shards, [0] * len(quotas), quotas)], _TREE_NODE_SCHEMA
    )
    for _ in range(math.ceil(math.log2(shards) / _LEVELS_PER_PASS)):
        nodes = nodes.mapInArrow(partial(_split_nodes, seed), _TREE_NODE_SCHEMA)
        nodes = nodes.repartition(choose_task_count(spark), "shard")
    shard_quotas = nodes.select(
        "shard", "firsts", F.posexplode("quotas").alias("number", "draws")
    )
    range_start = F.col("firsts")[F.col("number")].alias("first")
    return shard_quotas.select("shard", "number", range_start, "draws").filter(
        F.col("draws") > 0
    )


@dataclass(frozen=True)
class _SourcePlan:
    """Sampling plan for one source. ``start`` is the total size of all lower-numbered sources."""

    source: Source
    number: int
    start: int
    size: int
    target: Fraction
    blocks: int

    COLUMNS = (
        "name string, number int, source_size long, target double, blocks long, epochs int, "
        "stop long"
    )

    @property
    def epochs(self) -> int:
        return self.target // self.size if self.size else 0

    def as_row(self) -> tuple:
        """Return a ``COLUMNS`` row. ``stop`` is the global word offset ending the partial epoch."""
        stop = self.start + round(self.target - self.epochs * self.size)
        target = float(self.target)
        return (
            self.source,
            self.number,
            self.size,
            target,
            self.blocks,
            self.epochs,
            stop,
        )


def _plan_sources(
    doc_metadata: DataFrame,
    weights: Mapping[Source, float],
    share: float,
    max_epochs: float,
    block_documents: int,
) -> list[_SourcePlan]:
    """Build a sampling plan for each weighted source.

    Unweighted sources are aggregated into one group, so the number of rows collected to the driver
    is bounded by the number of weights.
    """
    names = [name for name, weight in weights.items() if weight > 0]
    names.sort(key=lambda name: (name is None, name))
    sources_df = create_literal_df(
        doc_metadata.sparkSession, enumerate(names), "place int, name string"
    )
    totals = (
        doc_metadata.join(
            F.broadcast(sources_df), F.col("source").eqNullSafe(F.col("name")), "left"
        )
        .groupBy("place")
        .agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
        .collect()
    )
    weighted_totals = sorted(total for total in totals if total.place is not None)
    sizes = {names[total.place]: total.size for total in weighted_totals}
    targets = allocate_budget(
        sizes, weights, Fraction(share) * sum(t.size for t in totals), max_epochs
    )
    block_documents = max(
        block_documents, max_epochs * sum(t.rows for t in totals) / _MAX_DRAWS
    )
    plans, start = [], 0
    for source_id, (name_index, size, row_count) in enumerate(weighted_totals):
        num_blocks = math.ceil(row_count / block_documents)
        plans.append(
            _SourcePlan(
                names[name_index],
                source_id,
                start,
                size,
                targets[names[name_index]],
                num_blocks,
            )
        )
        start += size
    return plans


def _assign_blocks(df: DataFrame, plans_df: DataFrame) -> DataFrame:
    joined_df = df.join(
        F.broadcast(plans_df), F.col("source").eqNullSafe(F.col("name")), "left"
    )
    return joined_df.withColumn("block", F.pmod("lot", "blocks"))


def _find_boundary_blocks(doc_metadata: DataFrame) -> DataFrame:
    """Find each partial epoch's last block and the document hashes (``lots``) selected from it."""
    weighted_docs = doc_metadata.dropna(subset="number")
    block_sizes = weighted_docs.groupBy("number", "block", "stop").agg(
        F.sum("size").alias("size")
    )
    running_totals = add_running_totals(
        sort_with_position(block_sizes, ["number", "block"]), {"end": F.col("size")}
    )
    budgets = running_totals.withColumn(
        "room", F.col("stop") - (F.col("end") - F.col("size"))
    )
    boundaries = budgets.filter(F.col("room").between(1, F.col("size"))).select(
        "number", "block", "room"
    )
    return (
        doc_metadata.join(
            F.broadcast(boundaries), ["number", "block"]
        )  # At most one row per weighted source.
        .groupBy("number", "block", F.col("epochs").alias("epoch"), "room", "lot")
        .agg(F.sum("size").alias("size"))
        .groupBy("number")
        .applyInArrow(
            _fill_remaining_budget,
            "number int, block long, epoch int, lots array<long>",
        )
    )


def _fill_remaining_budget(block: pa.Table) -> pa.Table:
    """Greedily select documents that fit, then apply the single swap that best meets the budget."""
    block, sentinel = block.sort_by("lot"), (0, None)
    remaining, selected, skipped = block["room"][0].as_py(), [sentinel], [sentinel]
    for size, doc_hash in zip(
        block["size"].to_pylist(), block["lot"].to_pylist(), strict=True
    ):
        if size <= remaining:
            remaining -= size
            selected.append((size, doc_hash))
        else:
            skipped.append((size, doc_hash))
    removed, added = min(
        product(selected, skipped),
        key=lambda swap: abs(remaining + swap[0][0] - swap[1][0]),
    )
    selected_hashes = sorted(
        doc_hash for _, doc_hash in {*selected, added} - {removed, sentinel}
    )
    key_row = block.select(["number", "block", "epoch"])[:1]
    return key_row.append_column(
        "lots", pa.array([selected_hashes], pa.list_(pa.int64()))
    )


def _split_nodes(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def split_node(
        shard: int, shards: int, firsts, quotas, levels: int
    ) -> Iterator[dict]:
        if shards == 1 or not levels or not np.any(quotas):
            yield {"shard": shard, "shards": shards, "firsts": firsts, "quotas": quotas}
            return
        half = shards // 2
        rng = np.random.default_rng([abs(seed), shard, shards])
        left_quotas = rng.multivariate_hypergeometric(
            quotas, int(np.sum(quotas)) * half // shards
        )
        yield from split_node(shard, half, firsts, left_quotas, levels - 1)
        yield from split_node(
            shard + half,
            shards - half,
            firsts + left_quotas,
            quotas - left_quotas,
            levels - 1,
        )

    for batch in batches:
        for node in batch.to_pylist():
            descendants = list(split_node(**node, levels=_LEVELS_PER_PASS))
            yield pa.RecordBatch.from_pylist(descendants, batch.schema)


def _draw_blocks(
    shard_ranges: DataFrame, plans: list[_SourcePlan], quotas: list[int]
) -> DataFrame:
    """Explode the shard ranges into ``shard, number, block, epoch``, exactly one row per draw."""
    strides = create_literal_df(
        shard_ranges.sparkSession,
        [
            (plan.number, plan.blocks, q, _coprime_stride(q))
            for plan, q in zip(plans, quotas, strict=True)
        ],
        "number int, blocks long, quota long, stride long",
    )
    positions = F.explode(F.sequence("first", F.col("first") + F.col("draws") - 1))
    draw_index = F.col("turn") * F.col("stride") % F.col("quota")
    return (
        shard_ranges.join(F.broadcast(strides), "number")
        .withColumn("turn", positions)
        .select(
            "shard",
            "number",
            (draw_index % F.col("blocks")).alias("block"),
            F.floor(draw_index / F.col("blocks")).cast("int").alias("epoch"),
        )
    )


def _coprime_stride(quota: int) -> int:
    """Return a stride coprime to ``quota``, so that every draw is visited.

    The search starts from the golden ratio to keep consecutive draws far apart.
    """
    candidates = count(round(quota * (math.sqrt(5) - 1) / 2))
    return next(stride for stride in candidates if math.gcd(stride, quota) == 1)
