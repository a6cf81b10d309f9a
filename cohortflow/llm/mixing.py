"""Mix sources according to target weights, sampling an exact word budget from each.

Each document gets a random sort key from a hash of its id. Within a source, a cumulative sum of
document sizes in key order locates the budget cutoff. The keys are uniformly distributed, so
equal-width key ranges are balanced, and the sum is computed in two stages: first over a source's
per-range totals, then over the documents in the range that contains the cutoff. Only those
documents are shuffled, since ordering within the other ranges does not affect the result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.llm.corpus import SPACE, WORD, sql_literal
from cohortflow.operators.ordering import add_row_numbers
from cohortflow.operators.skew import salted_join
from cohortflow.session import get_shuffle_partitions
from cohortflow.storage import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]


def weights_by_name(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> WeightFunction:
    """Assign weights by source name, using ``default_weight`` for unlisted sources."""

    def add_weights(sources: DataFrame) -> DataFrame:
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = sources.sparkSession.createDataFrame(
            rows, "name string, weight double"
        )
        joined = sources.join(weights_df, F.expr("source <=> name"), "left")
        return joined.drop("name").fillna({"weight": float(default_weight)})

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to the sources, ordered by name with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = add_row_numbers(
            sources, [F.asc_nulls_last("source")], "turn", first=0
        )
        weight = F.lit([float(weight) for weight in weights])[
            F.col("turn") % len(weights)
        ]
        return numbered.withColumn("weight", weight).drop("turn")

    return add_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1.0,
    most_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each document.

    The total budget, ``share`` times the corpus word count, is allocated to sources by weight. Each
    source is capped at ``most_epochs`` epochs, and any shortfall is redistributed to the others by
    weight. A source contributes as many full epochs as fit, then documents in random order up to
    its target, rounded to the nearest word. At most one document per source is therefore truncated.

    Adds or overwrites ``size``, ``source_size``, the source's ``target`` and ``taken`` (words
    sampled across all epochs). All rows are preserved, and duplicates are counted separately.
    Null is treated as a regular source, null text has no words, and sources with non-positive
    weights are not sampled. The result does not depend on the input partitioning.
    """
    if share < 0 or most_epochs < 1:
        raise ValueError(f"cannot take a share of {share} in {most_epochs} epochs")
    range_bits = (4 * get_shuffle_partitions(docs.sparkSession)).bit_length()
    added_cols = ("size", "source_size", "target", "taken")
    # Wrap the source in the ``origin`` struct to make the join key null-safe.
    keyed = docs.drop(*added_cols).selectExpr(
        "struct(*) AS doc",
        "named_struct('source', source) AS origin",
        f"xxhash64(doc_id, IF(doc_id IS NULL, text, NULL), {seed}L) AS draw",
    )
    keyed = keyed.withColumn("key_range", F.shiftright("draw", 64 - range_bits))
    word_count = F.expr(
        f"bigint(regexp_count(coalesce(doc.text, ''), {sql_literal(WORD)}))"
    )

    range_totals = materialize(
        keyed.groupBy("origin", "key_range").agg(F.sum(word_count).alias("words")),
        "ranges",
    )
    source_sizes = range_totals.groupBy("origin.source").agg(
        F.sum("words").alias("source_size")
    )
    targets = _compute_source_targets(
        materialize(weight_fn(source_sizes), "sources"), share, most_epochs
    )
    with_cutoffs = salted_join(
        keyed,
        materialize(_compute_epoch_cutoffs(range_totals, targets), "cuts"),
        ["origin"],
    )
    with_cutoffs = with_cutoffs.withColumn("size", word_count)

    non_boundary_docs = with_cutoffs.filter("key_range <> cut").withColumn(
        "taken", F.expr("(epochs + int(key_range < cut)) * size")
    )
    cumulative_size = F.sum("size").over(
        Window.partitionBy("origin", "key_range")
        .orderBy("draw", "doc.doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    boundary_docs = (
        with_cutoffs.filter("key_range = cut")
        .withColumn("left", F.col("left") - cumulative_size + F.col("size"))
        .withColumn("taken", F.expr("epochs * size + least(size, greatest(left, 0))"))
    )
    return non_boundary_docs.select("doc.*", *added_cols).union(
        boundary_docs.select("doc.*", *added_cols)
    )


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1.0,
    most_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Apply :func:`plan_mix` and return one row per sampled copy of each document.

    Adds or overwrites ``epoch`` (zero-based) and ``n_words`` (the copy's word count). If a budget
    ends partway through a document, its last copy is truncated after the last word that fits.
    Documents with no words contribute nothing to the mix and are dropped.
    """
    docs = docs.drop("epoch", "n_words")
    packed = docs.select("doc_id", "source", "text", F.struct("*").alias("rest"))
    packed = packed.withColumn("rest", F.col("rest").withField("text", F.lit("")))
    copies = (
        plan_mix(packed, weight_fn, share, most_epochs, seed)
        .filter("taken > 0")
        .selectExpr("*", "explode(sequence(0, int((taken - 1) DIV size))) AS epoch")
        .selectExpr("*", "least(size, taken - epoch * size) AS n_words")
    )
    word_pattern = sql_literal(rf"\G{SPACE}*+{WORD}")
    truncated_sql = f"array_join(slice(regexp_extract_all(text, {word_pattern}, 0), 1, int(n_words)), '')"
    text = F.expr(f"IF(n_words = size, text, {truncated_sql})")
    return copies.withColumn("rest", F.col("rest").withField("text", text)).select(
        "rest.*", "epoch", "n_words"
    )


def _compute_source_targets(
    sources: DataFrame, share: float, most_epochs: int
) -> DataFrame:
    """Compute each source's ``target``: its weight times a shared scale, capped by the epoch limit.

    The scale increases until no more sources hit their cap. Each iteration is one small aggregation.
    """
    sources = sources.withColumn("weight", F.expr("greatest(double(weight), 0D)"))
    cap_sql = f"{most_epochs}D * source_size"
    scale, prev_num_capped = 0.0, -1
    while True:
        is_capped = f"weight > 0 AND weight * {scale!r}D >= {cap_sql}"
        num_capped, total_words, capped_words, uncapped_weight = sources.selectExpr(
            f"count_if({is_capped})",
            "sum(source_size)",
            f"sum(IF({is_capped}, source_size, 0))",
            f"sum(IF({is_capped}, 0, weight))",
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            break
        scale = (share * total_words - most_epochs * capped_words) / uncapped_weight
        prev_num_capped = num_capped
    target_sql = f"least({cap_sql}, weight * {scale!r}D) AS target"
    return sources.selectExpr("source", "source_size", target_sql)


def _compute_epoch_cutoffs(range_totals: DataFrame, targets: DataFrame) -> DataFrame:
    """Return one row per source with its number of full ``epochs`` and its partial epoch's cutoff.

    ``cut`` is the key range containing the cutoff, and ``left`` is the remaining word budget at the
    start of that range.
    """
    budgets = targets.selectExpr(
        "named_struct('source', source) AS origin",
        "source_size",
        "target",
        "bigint(round(target)) DIV greatest(source_size, 1) AS epochs",
        "bigint(round(target)) % greatest(source_size, 1) AS left",
    )
    source_window = Window.partitionBy("origin").orderBy("key_range")
    return (
        range_totals.withColumn(
            "before", F.sum("words").over(source_window) - F.col("words")
        )
        .join(budgets, "origin")
        .filter("before + words > left OR source_size = 0")
        .withColumn("cut", F.first("key_range").over(source_window))
        .filter("key_range = cut")
        .selectExpr(
            "origin", "source_size", "target", "epochs", "cut", "left - before AS left"
        )
    )
