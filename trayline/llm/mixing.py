"""Mix sources to target weights using capped water-filling and seeded resampling.

The sampling plan has one row per source: its number of full epochs and a hash cutoff that selects documents
for one extra copy. Documents only look up their source in the plan, so their texts are not grouped or sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trayline.jobs import job
from trayline.llm.corpus import read_corpus
from trayline.operators.numbering import number_rows
from trayline.operators.skew import broadcast_if_few
from trayline.session import materialize

Weights = Mapping[str | None, float] | Sequence[float]

# The top bits of the sampling hash split each source into 4096 ranges, only one of which needs sorting.
_RANGE_SHIFT = 52


def word_count(text_col: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(
        F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("long")


def _source_key() -> Column:
    """Return a null-safe join key for the source that sorts by code point, nulls last."""
    return F.struct(
        F.isnull("source").alias("missing"),
        F.col("source").cast("string").alias("name"),
    )


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("There must be weights, and none may be negative.")
    if isinstance(weights, Mapping):
        weight_map = F.create_map(
            *(
                F.lit(x)
                for pair in zip(weights, values)
                if pair[0] is not None
                for x in pair
            )
        )
        weight = F.when(F.col("key.missing"), float(weights.get(None, 0)))
        weight = weight.otherwise(
            F.try_element_at(weight_map.cast("map<string, double>"), "key.name")
        )
        return sources.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    index = ((F.col("place") - 1) % len(values)).cast("int")
    return (
        number_rows(sources, ["key"], "place")
        .withColumn("weight", F.get(F.lit(values), index))
        .drop("place")
    )


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``sources`` (source_size, weight): a weighted share of ``budget``, capped at ``max_epochs``.

    Each iteration caps the sources that are saturated at the current level and redistributes the remaining
    budget, until no more sources are capped. If the budget exceeds the sum of the caps, every source gets its cap.
    """
    cap = F.col("source_size") * float(max_epochs)
    level = 0.0
    prev_capped_count = -1
    while True:
        at_cap = cap <= level * F.col("weight")
        capped_count, capped_size, uncapped_weight = sources.agg(
            F.count_if(at_cap),
            F.sum(F.when(at_cap, cap).otherwise(0)),
            F.sum(F.when(~at_cap, F.col("weight"))),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, level * F.col("weight")))
        level = (budget - capped_size) / uncapped_weight
        prev_capped_count = capped_count


def _compute_cutoffs(
    hashes: DataFrame, ranges: DataFrame, plan: DataFrame
) -> DataFrame:
    """Return each source's hash cutoff: the last ``draw`` that brings the cumulative size closer to ``rest``."""
    preceding_size = F.sum("size").over(
        Window.partitionBy("key").orderBy("range")
    ) - F.col("size")
    totals = ranges.withColumn("before", preceding_size).join(
        plan.select("key", "rest"), "key"
    )
    boundary = totals.filter("before < rest AND rest <= before + size").selectExpr(
        "key", "range", "rest - before AS rest"
    )
    boundary_hashes = hashes.join(
        broadcast_if_few(materialize(boundary)), ["key", "range"]
    )
    boundary_hashes = boundary_hashes.groupBy("key", "rest", "draw").agg(
        F.sum("size").alias("size")
    )
    midpoint = (
        F.sum("size").over(Window.partitionBy("key").orderBy("draw"))
        - F.col("size") / 2
    )
    cutoff = F.expr(
        "nvl(max(draw) FILTER (WHERE middle <= rest), try_subtract(min(draw), 1)) AS cutoff"
    )
    return boundary_hashes.withColumn("middle", midpoint).groupBy("key").agg(cutoff)


def mix_sources(
    docs: DataFrame,
    size: Column,
    weights: Weights = (3, 1, 2),
    budget_share: float = 1.5,
    max_epochs: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, ``target`` and each row's number of ``copies`` to ``docs`` (doc_id, source).

    The total budget is ``budget_share`` times the sum of ``size``. ``weights`` is either a mapping by source,
    where missing sources default to 0, or a list that is cycled over the sources in code-point order.
    Null is treated as its own source and sorts last. Each source's sampled size is within half a document
    of its target, and no document gets more than ``ceil(max_epochs)`` copies.

    Null sizes count as 0. Within a source, rows with duplicate or null ids are all counted and get the same
    number of copies per id. Empty input gives empty output, and existing output columns are overwritten.
    """
    size = F.coalesce(size.cast("long"), F.lit(0))
    hashes = materialize(
        docs.select(
            _source_key().alias("key"),
            _sampling_hash(seed).alias("draw"),
            size.alias("size"),
        )
    )
    hashes = hashes.withColumn("range", F.shiftright("draw", _RANGE_SHIFT))
    ranges = materialize(
        hashes.groupBy("key", "range").agg(F.sum("size").alias("size"))
    )
    sources = _with_weights(
        materialize(ranges.groupBy("key").agg(F.sum("size").alias("source_size"))),
        weights,
    )
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)

    plan = water_fill(sources, budget, max_epochs)
    plan = plan.withColumn(
        "epochs", F.expr("int(nvl(floor(try_divide(target, source_size)), 0))")
    )
    plan = plan.withColumn("rest", F.expr("target - epochs * source_size"))
    plan = broadcast_if_few(
        materialize(plan.join(_compute_cutoffs(hashes, ranges, plan), "key", "left"))
    )

    keyed = docs.select(
        F.struct("*").alias("row"),
        _source_key().alias("key"),
        _sampling_hash(seed).alias("draw"),
    )
    row = (
        F.col("row")
        .withField("source_size", F.col("source_size"))
        .withField("target", F.col("target"))
    )
    row = row.withField("copies", F.expr("epochs + if(draw <= cutoff, 1, 0)"))
    return keyed.join(plan, "key").select(row.alias("row")).select("row.*")


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``epoch`` column."""
    return mixed.filter("copies > 0").withColumn(
        "epoch", F.expr("explode(sequence(0, copies - 1))")
    )


@job
def source_mix(
    spark: SparkSession,
    source_dir: str,
    budget_share: float = 1.5,
    max_epochs: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words each document contributes to the mix, cycling through source weights 3, 1, 2."""
    doc_sizes = materialize(
        read_corpus(spark, source_dir).select(
            "doc_id", "source", word_count().alias("size")
        )
    )
    mixed = mix_sources(
        doc_sizes,
        F.col("size"),
        budget_share=budget_share,
        max_epochs=max_epochs,
        seed=seed,
    )
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )
