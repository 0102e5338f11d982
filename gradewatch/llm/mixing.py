"""Resample sources to target mixture weights using only DataFrame operations.

Documents are grouped into the leaves of a domain > language > source hierarchy, and the token budget is allocated
top-down by weight. A node's capacity is its token count times ``max_epochs``. Budget above that capacity is
redistributed to its siblings in proportion to their weights, and goes to the parent's siblings only when all of them
are at capacity. Each leaf is then treated as a sequence of epochs, each in its own seeded order, and the prefix whose
token count is closest to the leaf's budget is selected.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewatch.llm.staging import (
    Stage,
    broadcast_or_salted_join,
    checkpoint_result,
    staging,
)
from gradewatch.llm.words import WORD_PATTERN
from gradewatch.operators.ordering import with_running_totals
from gradewatch.schema import make_unique_column_name

LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class MixtureSettings:
    """Target mixture configuration. Weights are relative to the siblings present in the data and default to 1."""

    domain_of_source: Mapping[str, str] = field(default_factory=dict)
    other_domain: str = "web"
    """Default domain for sources not listed in ``domain_of_source``."""
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    language_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    total_tokens: int | None = None
    """Total token budget. Defaults to the token count of the corpus."""
    max_epochs: int = 2
    seed: int = 42

    def __post_init__(self) -> None:
        weights = chain(
            self.domain_weights.values(),
            self.language_weights.values(),
            self.source_weights.values(),
        )
        if self.max_epochs < 1 or not all(
            value >= 0 for value in (self.total_tokens or 0, *weights)
        ):
            raise ValueError(
                "max_epochs must be positive, and neither weights nor the budget may be negative"
            )


def word_count() -> Column:
    """Count whitespace-separated words, the default document size. Planning treats null text as size 0."""
    return F.regexp_count("text", F.lit(WORD_PATTERN))


def plan_mixture(
    docs: DataFrame, settings: MixtureSettings, token_count: Column | None = None
) -> DataFrame:
    """Compute the sampling plan, using ``token_count`` as each document's size. Return one row per leaf:

    * ``domain``, ``lang`` and ``source``; a null language or source forms its own group, with weight 1;
    * ``available_tokens`` and ``budget``; budgets total less than requested only if all siblings are at capacity;
    * ``full_epochs`` and ``last_turn``, the sort key cutoff of the final partial epoch (null if that epoch is empty).

    A null or negative size counts as 0. Within a leaf, rows with the same ``doc_id`` (including null) are selected or
    dropped together. Only ids and sizes are shuffled, and no leaf is sorted in a single task.
    """
    size = F.greatest(
        (word_count() if token_count is None else token_count).cast("long"), F.lit(0)
    )
    with staging(docs.sparkSession, "mixing") as stage:
        sizes = stage(
            docs.select(
                _leaf_key(settings).alias("leaf"), "doc_id", size.alias("n_tokens")
            )
        )
        leaves = stage(
            sizes.groupBy("leaf").agg(F.sum("n_tokens").alias("available_tokens"))
        )
        divisor = F.greatest("available_tokens", F.lit(1))
        budgets = stage(
            _with_leaf_budgets(leaves, settings, stage)
            .withColumn("rest", F.col("budget") % divisor)
            .withColumn(
                "full_epochs",
                F.round((F.col("budget") - F.col("rest")) / divisor).cast("int"),
            )
        )
        plan = budgets.join(
            _find_epoch_cutoffs(sizes, budgets, settings), "leaf", "left"
        )
        return checkpoint_result(
            plan.select(
                "leaf.*", "available_tokens", "budget", "full_epochs", "last_turn"
            )
        )


def apply_mixture(
    docs: DataFrame,
    plan: DataFrame,
    settings: MixtureSettings,
    epoch_column: str | None = "epoch",
) -> DataFrame:
    """Return each row once per epoch in which the plan selects it, with the zero-based epoch in ``epoch_column``.

    With ``epoch_column=None`` the schema is unchanged. Rows whose leaf is missing from the plan are dropped.
    """
    leaf_col, allocation_col, temp_epoch_col = (
        make_unique_column_name(prefix, docs) for prefix in ("leaf", "share", "epoch")
    )
    allocations = plan.select(
        F.struct(*LEVELS).alias(leaf_col),
        F.struct("full_epochs", "last_turn").alias(allocation_col),
    )
    full_epochs = F.col(allocation_col)["full_epochs"]
    in_partial_epoch = (
        _epoch_sort_key(settings, full_epochs) <= F.col(allocation_col)["last_turn"]
    )
    epochs = F.slice(
        F.sequence(F.lit(0), full_epochs),
        1,
        full_epochs + F.when(in_partial_epoch, 1).otherwise(0),
    )
    mixed = broadcast_or_salted_join(
        docs.withColumn(leaf_col, _leaf_key(settings)), allocations, [leaf_col]
    ).withColumn(temp_epoch_col, F.explode(epochs))
    return (
        mixed.withColumn(epoch_column, F.col(temp_epoch_col)) if epoch_column else mixed
    ).drop(leaf_col, allocation_col, temp_epoch_col)


def mix_sources(
    docs: DataFrame,
    settings: MixtureSettings,
    token_count: Column | None = None,
    epoch_column: str | None = "epoch",
) -> DataFrame:
    """Plan and apply a mixture. ``docs`` must have ``lang`` and ``source``. Empty input produces empty output."""
    return apply_mixture(
        docs, plan_mixture(docs, settings, token_count), settings, epoch_column
    )


def source_domain(settings: MixtureSettings) -> Column:
    """Map each row's source to its domain."""
    return _look_up(settings.domain_of_source, F.col("source"), settings.other_domain)


def _leaf_key(settings: MixtureSettings) -> Column:
    return F.struct(source_domain(settings).alias("domain"), "lang", "source")


def _epoch_sort_key(settings: MixtureSettings, epoch: Column) -> Column:
    """Return the seeded hash that orders documents within an epoch."""
    return F.xxhash64(F.lit(settings.seed), epoch, "doc_id")


def _look_up(mapping: Mapping, key: Column, default: str | float) -> Column:
    if not mapping:
        return F.lit(default)
    entries = F.create_map(
        *(F.lit(item) for entry in mapping.items() for item in entry)
    )
    return F.coalesce(F.try_element_at(entries, key), F.lit(default))


def _with_leaf_budgets(
    leaves: DataFrame, settings: MixtureSettings, stage: Stage
) -> DataFrame:
    """Add a ``budget`` column to the leaves by allocating the total budget top-down, one level at a time."""
    weight_maps = (
        settings.domain_weights,
        settings.language_weights,
        settings.source_weights,
    )
    weights = [
        _look_up(mapping, F.col("leaf")[level], 1.0)
        for level, mapping in zip(LEVELS, weight_maps, strict=True)
    ]
    capacity = F.when(
        F.least(*weights) > 0, F.col("available_tokens") * settings.max_epochs
    ).otherwise(0)

    def node_path(depth: int) -> Column:
        return F.array(*(F.col("leaf")[level] for level in LEVELS[:depth])).cast(
            "array<string>"
        )

    total_budget = (
        F.sum("available_tokens")
        if settings.total_tokens is None
        else F.max(F.lit(settings.total_tokens))
    )
    # Materialise the root's path so that Spark treats it as a regular join key instead of constant-folding it.
    budgets = stage(
        leaves.agg(total_budget.cast("double").alias("budget")).withColumn(
            "node", node_path(0)
        )
    )
    for depth, weight in enumerate(weights):
        children = leaves.filter(capacity > 0).groupBy(
            node_path(depth).alias("parent"), node_path(depth + 1).alias("node")
        )
        nodes = children.agg(
            F.sum(capacity).alias("capacity"), F.first(weight).alias("weight")
        )
        budgets = stage(
            _allocate_budget(nodes, budgets.withColumnRenamed("node", "parent"))
        )
    leaf_budgets = leaves.withColumn("node", node_path(len(LEVELS))).join(
        budgets, "node", "left"
    )
    return leaf_budgets.select(
        *leaves.columns,
        F.coalesce(F.round("budget").cast("long"), F.lit(0)).alias("budget")
    )


def _allocate_budget(nodes: DataFrame, parent_budgets: DataFrame) -> DataFrame:
    """Split each parent's budget among its children by water-filling: each gets min(capacity, level * weight).

    Nodes saturate in order of capacity / weight. Each node yields a candidate level by assuming that exactly the nodes
    before it are saturated. The highest candidate is the level that exhausts the parent's budget.
    """
    capacity_ratio_desc = [(F.col("capacity") / F.col("weight")).desc(), F.col("node")]
    running_totals = with_running_totals(
        nodes,
        ["parent"],
        capacity_ratio_desc,
        {"open_weight": F.col("weight"), "open_capacity": F.col("capacity")},
    )
    saturated_capacity = F.col("open_capacity_total") - F.col("open_capacity")
    level = F.max((F.col("budget") - saturated_capacity) / F.col("open_weight"))
    levels = (
        running_totals.join(parent_budgets, "parent")
        .groupBy("parent")
        .agg(level.alias("level"))
    )
    allocation = F.least("capacity", F.col("level") * F.col("weight"))
    return running_totals.join(levels, "parent").select(
        "node", allocation.alias("budget")
    )


def _find_epoch_cutoffs(
    sizes: DataFrame, budgets: DataFrame, settings: MixtureSettings
) -> DataFrame:
    """For each leaf, find the sort key cutoff in its partial epoch that brings the total closest to the budget."""
    partial_epochs = budgets.filter(F.col("rest") > 0).select(
        "leaf", "full_epochs", "rest"
    )
    tokens_by_sort_key = (
        broadcast_or_salted_join(sizes, partial_epochs, ["leaf"])
        .groupBy(
            "leaf",
            "rest",
            _epoch_sort_key(settings, F.col("full_epochs")).alias("turn"),
        )
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    running_totals = with_running_totals(
        tokens_by_sort_key, ["leaf"], ["turn"], {"so_far": F.col("n_tokens")}
    )
    selected = running_totals.filter(
        2 * F.col("so_far") - F.col("n_tokens") <= 2 * F.col("rest")
    )
    return selected.groupBy("leaf").agg(F.max("turn").alias("last_turn"))
