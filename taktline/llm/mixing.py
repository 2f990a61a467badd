"""Mix sources to target weights by upsampling and downsampling their documents. Runs entirely in the JVM."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from taktline.llm.frames import (
    broadcast_if_small,
    unique_column_name,
    with_struct_fields,
)
from taktline.operators.relational import aggregate, distinct
from taktline.operators.skew import running_total
from taktline.sources.scratch import keeps_only_result, materialize

TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``weight_cycle`` round-robin, in code point order with nulls last."""
    ranked_sources = running_total(
        materialize(distinct(docs, "source")), [], ["source"], "1", "place"
    )
    weights = lit([float(weight) for weight in weight_cycle])
    return ranked_sources.select(
        "source",
        weights[((col("place") - 1) % len(weight_cycle)).cast("int")].alias("weight"),
    )


@keeps_only_result
def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_repeats: float = 3.0,
    seeds: Sequence[int] = range(32),
) -> DataFrame:
    """Build a per-source sampling plan: ``source``, ``weight``, ``source_size``, ``target``, ``rate`` and ``seed``.

    Sizes are counts of tokens delimited by ASCII whitespace. The token budget is ``budget_share`` of the total,
    allocated in proportion to each source's ``weight`` in ``weights``. Targets are capped at ``max_repeats`` times the
    source size, and any excess is redistributed to the other sources by weight. ``rate`` is target divided by size.
    Sampling variance can put a small source far from its target, so each source uses the seed in ``seeds`` that
    minimizes the error. Pass a single seed for plain random sampling.

    A null source is treated as a regular source. Sources with no positive weight or no tokens get rate 0. If a source
    has multiple weights, the highest is used. Null and empty texts have size 0, and long texts are not truncated.
    Duplicate rows are counted separately. Empty input produces an empty plan. Only ``doc_id``, ``source`` and ``text``
    are read.
    """
    if budget_share < 0 or max_repeats <= 0 or not seeds:
        raise ValueError(
            "a mixture needs a budget of at least 0, a positive limit on repeats and a seed"
        )
    doc_sizes = materialize(
        docs.select(
            _source_key().alias("key"),
            _token_count().alias("size"),
            _document_hash().alias("identity"),
        )
    )
    source_weights = aggregate(
        weights.select(_source_key().alias("key"), "weight"),
        ["key"],
        "max(double(weight)) AS weight",
    )
    source_stats = materialize(
        aggregate(doc_sizes, ["key"], "sum(size) AS source_size")
        .join(source_weights, "key", "left")
        .selectExpr(
            "key",
            "greatest(weight, 0D) AS weight",
            "source_size",
            f"source_size * {max_repeats}D AS ceiling",
        )
    )
    target = least(
        "ceiling", col("weight") * _tokens_per_weight(source_stats, budget_share)
    )
    rate = when(
        col("source_size") > 0,
        least(target / col("source_size"), lit(float(max_repeats))),
    )
    sampling_rates = broadcast_if_small(
        source_stats.withColumns({"target": target, "rate": rate.otherwise(0.0)})
    )

    seed_errors = [
        struct(
            F.abs(
                F.sum(
                    col("size")
                    * _sample_copy_count(col("identity"), col("rate"), lit(seed))
                )
                - F.max("target")
            ),
            lit(seed).alias("seed"),
        )
        for seed in seeds
    ]
    best_seeds = (
        doc_sizes.join(sampling_rates, "key")
        .groupBy("key")
        .agg(array_min(array(*seed_errors)).seed.alias("seed"))
    )
    return best_seeds.join(sampling_rates, "key").select(
        "key.source", "weight", "source_size", "target", "rate", "seed"
    )


def assign_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add each row's ``size``, its source's ``source_size`` and ``target``, and its sampled number of ``copies``.

    Existing columns with the same names are overwritten. Rows whose source is missing from the plan get zero copies.
    """
    docs_with_plan, plan_col, copies = _with_plan(docs, plan)
    sampling_fields = struct(
        _token_count().alias("size"),
        col(plan_col).source_size.alias("source_size"),
        col(plan_col).target.alias("target"),
        copies.alias("copies"),
    )
    return with_struct_fields(docs_with_plan, sampling_fields).drop(plan_col)


def mix_sources(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Emit each row ``floor(rate)`` times, plus once more with probability equal to the fractional part of ``rate``.

    Sampling uses a hash of the seed, ``doc_id`` and ``text`` (both columns may be null), so it is deterministic across
    reruns and task retries, and duplicate rows get the same number of copies. All input columns are preserved,
    regardless of their names.
    """
    docs_with_plan, plan_col, copies = _with_plan(docs, plan)
    copy_col = unique_column_name(docs_with_plan, "copy")
    return docs_with_plan.withColumn(
        copy_col, explode(array_repeat(lit(True), copies))
    ).drop(plan_col, copy_col)


def _with_plan(docs: DataFrame, plan: DataFrame) -> tuple[DataFrame, str, Column]:
    """Join the plan as a struct column. Return the DataFrame, that column's name and the copy count expression."""
    key_col = unique_column_name(docs, "plan_key")
    plan_col = unique_column_name(docs, "plan")
    plan_lookup = plan.select(
        _source_key().alias(key_col),
        struct("source_size", "target", "rate", "seed").alias(plan_col),
    )
    docs_with_plan = docs.join(
        broadcast_if_small(plan_lookup), _source_key() == col(key_col), "left"
    ).drop(key_col)
    return (
        docs_with_plan,
        plan_col,
        coalesce(
            _sample_copy_count(
                _document_hash(), col(plan_col).rate, col(plan_col).seed
            ),
            lit(0),
        ),
    )


def _tokens_per_weight(source_stats: DataFrame, budget_share: float) -> float:
    """Compute the tokens allocated per unit of weight after redistributing the excess from capped sources."""
    tokens_per_weight = 0.0
    while True:
        is_capped = col("ceiling") <= col("weight") * tokens_per_weight
        budget, capped_tokens, uncapped_weight = source_stats.agg(
            F.sum("source_size") * budget_share,
            F.sum(when(is_capped, col("ceiling")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if not uncapped_weight or (
            budget - capped_tokens
        ) / uncapped_weight <= tokens_per_weight * (1 + 1e-12):
            return tokens_per_weight
        tokens_per_weight = (budget - capped_tokens) / uncapped_weight


def _sample_copy_count(doc_hash: Column, rate: Column, seed: Column) -> Column:
    uniform_draw = (
        shiftrightunsigned(xxhash64(doc_hash, seed.cast("bigint")), 11) / 2.0**53
    )
    return floor(rate).cast("int") + (uniform_draw < rate - floor(rate)).cast("int")


def _token_count() -> Column:
    return regexp_count(coalesce("text", lit("")), lit(TOKEN_PATTERN)).cast("bigint")


def _document_hash() -> Column:
    return xxhash64("doc_id", "text")


def _source_key() -> Column:
    """Return a null-safe join key for ``source``."""
    return struct("source")
