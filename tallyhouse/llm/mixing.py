"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source first contributes as many full epochs as fit its target. For the remaining fractional epoch, each document
gets an exponential sampling key divided by its quality weight, and documents are selected in key order until their
cumulative size reaches the budget. Running totals are range-partitioned, so a dominant source does not cause skew. If
the next document exceeds the remaining budget, later documents fill the gap. Uses only Spark SQL.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import WORD
from tallyhouse.operators.joins import JoinSide, skew_aware_join
from tallyhouse.operators.ranking import add_row_numbers, add_running_totals
from tallyhouse.sources.scratch import checkpoint, checkpoint_and_measure

MIX_COLUMNS = ("source_size", "target", "copies", "taken")

# Number of documents past a source's cutoff that are candidates for filling its remaining budget.
RESERVE_SIZE = 256

_GROUP, _PLAN = "_mix_source", "_mix_plan"


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def prose_weight(text: Column) -> Column:
    """Compute a cheap quality weight: 1 for plain prose, halved for every two symbols per 100 characters."""
    symbol_count = F.octet_length(text) - F.octet_length(
        F.regexp_replace(text, "[#*$%&|<>!]+", "")
    )
    return F.coalesce(
        F.pow(0.5, 50 * F.try_divide(symbol_count, F.length(text))), F.lit(1.0)
    )


def cyclic_weights(sources: DataFrame, cycle: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Assign each source a ``weight`` round-robin from ``cycle``, in code point order with nulls last."""
    numbered_df = add_row_numbers(sources, "number", [F.asc_nulls_last("source")])
    cycle_index = ((F.col("number") - 1) % len(cycle)).cast("int")
    return numbered_df.withColumn(
        "weight", F.lit(list(map(float, cycle)))[cycle_index]
    ).drop("number")


def compute_source_targets(
    sources: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Add ``target`` to ``(source, source_size, weight)`` by allocating ``share`` of the total size by weight.

    Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed by weight. Sources hit
    their caps in order of cap per unit of weight, so running totals give the final allocation without iterating.
    Sources with a null or non-positive weight get a target of 0.
    """
    cap = max_epochs * F.col("source_size")
    weight = F.col("weight").cast("double")
    total_exprs = {
        "size": F.sum("source_size"),
        "weight": F.sum(F.when(weight > 0, weight)),
    }
    sources, totals = checkpoint_and_measure(sources, **total_exprs)
    cumulative_df = add_running_totals(
        sources.filter(weight > 0), [cap / weight, "source"], limits=cap, weights=weight
    )
    remaining_size = share * (totals["size"] or 0) - (F.col("limits") - cap)
    remaining_weight = F.greatest(
        (totals["weight"] or 0) - (F.col("weights") - weight), weight
    )
    size_per_weight = (
        cumulative_df.agg(F.max(remaining_size / remaining_weight)).first()[0] or 0.0
    )
    return sources.withColumn(
        "target",
        F.when(weight > 0, F.least(cap, size_per_weight * weight)).otherwise(0.0),
    )


def _sampling_key(quality: Column, seed: int) -> Column:
    """Build a document's sort key for sampling: its exponential key, with ``doc_id`` as the tiebreaker."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5) / (
        1 << 52
    )
    weight = F.greatest(F.nanvl(quality, F.lit(0.0)), F.lit(0.0))
    key = F.coalesce(F.try_divide(-F.log(uniform), weight), F.lit(float("inf")))
    return F.struct(key.alias("key"), "doc_id")


def _select_fillers(candidates: Column, gap: Column) -> Column:
    """Return the sampling keys of the candidates that fill the remaining budget.

    Greedily selects each candidate that fits, then adds the shortest unselected one if more than half of it fits.
    """

    def add_if_fits(acc: Column, document: Column) -> Column:
        remaining = acc["gap"] - document["size"]
        selected = F.array_append(acc["taken"], document)
        return F.when(
            remaining >= 0, F.struct(remaining.alias("gap"), selected.alias("taken"))
        ).otherwise(acc)

    def finalize_selection(acc: Column) -> Column:
        skipped = F.array_except(candidates, acc["taken"])
        keys = acc["taken"]["draw"]
        shortest = F.get(
            skipped,
            (F.array_position(skipped["size"], F.array_min(skipped["size"])) - 1).cast(
                "int"
            ),
        )
        return F.when(
            shortest["size"] / 2 < acc["gap"], F.array_append(keys, shortest["draw"])
        ).otherwise(keys)

    initial_state = F.struct(gap.alias("gap"), F.slice(candidates, 1, 0).alias("taken"))
    return F.aggregate(candidates, initial_state, add_if_fits, finalize_selection)


def _sample_fractional_epoch(keys_df: DataFrame, budgets_df: DataFrame) -> DataFrame:
    """Add each source's cutoff key (``last_draw``) for its ``budget`` and the ``fillers`` selected past the cutoff."""
    has_size = F.col("size") > 0
    cumulative_size = F.col("reached")
    budget = F.col("budget")
    cumulative_df = add_running_totals(
        keys_df, ["draw"], [_GROUP], reached=F.col("size"), rank=has_size.cast("long")
    )
    within_budget = (cumulative_size <= budget) & (budget > 0)
    cutoffs_df = (
        skew_aware_join(cumulative_df, budgets_df, [_GROUP], "draw")
        .groupBy(*budgets_df.columns)
        .agg(
            F.max(F.when(within_budget, F.col("draw"))).alias("last_draw"),
            F.count_if(within_budget & has_size).alias("last_rank"),
            (budget - F.max(F.when(within_budget, cumulative_size).otherwise(0))).alias(
                "gap"
            ),
        )
    )
    cutoffs = JoinSide(cutoffs_df)
    in_reserve = (F.col("rank") - F.col("last_rank")).between(1, RESERVE_SIZE)
    by_source = (
        skew_aware_join(cumulative_df, cutoffs, [_GROUP], "draw")
        .filter(has_size & in_reserve)
        .groupBy(_GROUP, "gap")
    )
    reserves_df = by_source.agg(
        F.sort_array(F.collect_list(F.struct("draw", "size"))).alias("reserve")
    )
    fillers_df = reserves_df.select(
        _GROUP, _select_fillers(F.col("reserve"), F.col("gap")).alias("fillers")
    )
    return skew_aware_join(cutoffs.rows, fillers_df, [_GROUP], None, "left")


def _build_sampling_plan(
    keys_df: DataFrame,
    weigh: Callable[[DataFrame], DataFrame],
    share: float,
    max_epochs: int,
) -> DataFrame:
    """Compute each source's size, target, full epoch count and the sampling keys selected for its fractional epoch."""
    sizes_df = checkpoint(
        keys_df.groupBy(F.col(_GROUP)["source"].alias("source")).agg(
            F.sum("size").alias("source_size")
        )
    )
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets_df = compute_source_targets(weigh(sizes_df), share, max_epochs).select(
        F.struct("source").alias(_GROUP),
        "source_size",
        "target",
        epochs.alias("epochs"),
    )
    budgets_df = targets_df.withColumn(
        "budget", F.col("target") - F.col("epochs") * F.col("source_size")
    )
    plan = F.struct("source_size", "target", "epochs", "last_draw", "fillers")
    return _sample_fractional_epoch(keys_df, budgets_df).select(
        _GROUP, plan.alias(_PLAN)
    )


def mix_sources(
    documents: DataFrame,
    size: Column,
    quality: Column,
    weigh: Callable[[DataFrame], DataFrame] = cyclic_weights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add or replace ``source_size``, ``target``, ``copies`` and ``taken`` (copies times size) on every row.

    ``weigh`` adds a ``weight`` column to a ``(source, source_size)`` DataFrame. Documents are never split, and a source
    misses its target by at most half the size of its shortest unselected filler candidate. A null source forms its own
    group and a null size counts as 0. Documents with a null, NaN or non-positive quality are sampled last. Rows with
    duplicate ids all count and are sampled together.
    Documents are joined only to a per-source table, so they are not shuffled unless it is too large to broadcast.
    """
    size = F.coalesce(size.cast("long"), F.lit(0))
    sampling_key = _sampling_key(quality.cast("double"), seed)
    grouped_df = documents.withColumn(_GROUP, F.struct("source"))
    keys_df = checkpoint(
        grouped_df.groupBy(_GROUP, sampling_key.alias("draw")).agg(
            F.sum(size).alias("size")
        )
    )
    planned_df = skew_aware_join(
        grouped_df,
        _build_sampling_plan(keys_df, weigh, share, max_epochs),
        [_GROUP],
        "doc_id",
    )
    plan = F.col(_PLAN)
    is_sampled = (sampling_key <= plan["last_draw"]) | F.array_contains(
        plan["fillers"], sampling_key
    )
    copies = plan["epochs"] + F.when(is_sampled, 1).otherwise(0)
    mix_exprs = (plan["source_size"], plan["target"], copies, copies * size)
    return planned_df.withColumns(dict(zip(MIX_COLUMNS, mix_exprs))).drop(_GROUP, _PLAN)


def repeat_rows(mixed_df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times and add a zero-based ``epoch``, with full epochs numbered first."""
    copies = F.col("copies").cast("int")
    return mixed_df.withColumn(
        "epoch", F.explode(F.slice(F.sequence(F.lit(0), copies), 1, copies))
    )
