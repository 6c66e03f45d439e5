"""Batch key lookups against a large history table, with shuffle volume that depends only on the batch.

Small key sets are broadcast to filter the history during the scan. Larger ones use Spark's runtime Bloom filter,
built from the key hashes, so only rows that pass the filter are shuffled into an exact semi join.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayline.operators.merge import semi_join, unseen
from trayline.operators.skew import BROADCAST_BYTES, estimate_broadcast_bytes
from trayline.session import materialize, materialize_with_metrics

KEY_BROADCAST_BYTES = 16 << 20
# History can be thousands of times larger than a batch, so target a false positive rate of about 1 in 100,000.
BLOOM_BITS_PER_KEY = 24
# Cap the filter at 128 MB, reached at 45 million keys. At 110 million keys, the false positive rate is 1%.
MAX_BLOOM_BITS = 1 << 30


def _bloom_settings(key_count: int) -> dict[str, int | bool]:
    """Return settings that force one Bloom filter on the first join key, regardless of optimizer estimates.

    The filter is sized for ``key_count`` keys.
    """
    num_bits = min(BLOOM_BITS_PER_KEY * key_count, MAX_BLOOM_BITS)
    filter_settings = {
        "enabled": True,
        "expectedNumItems": key_count,
        "maxNumItems": key_count,
        "numBits": num_bits,
        "maxNumBits": num_bits,
        "creationSideThreshold": 1 << 62,
        "applicationSideScanSizeThreshold": 0,
    }
    return {
        f"spark.sql.optimizer.runtime.bloomFilter.{name}": value
        for name, value in filter_settings.items()
    } | {
        "spark.sql.optimizer.runtimeFilter.number.threshold": 1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        # Each task that reads keys builds a full-size filter, so avoid splitting the scan across every core.
        "spark.sql.files.minPartitionNum": 8,
    }


def _date_predicate(dates_by_col: Mapping[str, list]) -> Column:
    condition = F.lit(True)
    for name, values in dates_by_col.items():
        condition &= F.col(name).isin(values) | F.isnull(name)
    return condition


def build_date_filter(rows: DataFrame, date_cols: Sequence[str]) -> Column:
    """Build a predicate that matches the dates present in ``rows``, as well as null dates.

    Dates have low cardinality, so they are inlined as literals for partition pruning and file skipping.
    """
    date_aggs = [F.collect_set(name).alias(name) for name in date_cols]
    return _date_predicate(rows.agg(*date_aggs).first().asDict() if date_aggs else {})


def hashed_lookup(rows: DataFrame, broadcast: bool = True) -> DataFrame:
    """Materialize a lookup with one row per key and hint a hash join to avoid sorting the other side.

    Use a broadcast join if ``broadcast`` is set and the lookup fits, otherwise a shuffled hash join. Hash tables
    cannot spill, so a lookup too large for per-partition hash tables falls back to a sort-merge join.
    """
    lookup, metrics = materialize_with_metrics(
        rows, size=estimate_broadcast_bytes(rows)
    )
    if broadcast and metrics["size"] <= BROADCAST_BYTES:
        return F.broadcast(lookup)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        lookup.hint("shuffle_hash")
        if metrics["size"] <= num_partitions * BROADCAST_BYTES
        else lookup
    )


class BatchKeys:
    """The distinct ``keys`` of a batch, materialized with size metrics. Key comparisons are null-safe.

    ``key_dates`` are date columns determined by the key, used to prune history scans to the batch's dates.
    """

    def __init__(
        self, batch: DataFrame, keys: Sequence[str], key_dates: Sequence[str] = ()
    ):
        self.keys = list(keys)
        self.columns = list(dict.fromkeys([*keys, *key_dates]))
        keys_df = batch.select(self.columns).distinct()
        self._hashed, metrics = materialize_with_metrics(
            keys_df.withColumn("_wanted_hash", F.xxhash64(*keys)),
            key_count=F.count("*"),
            size=estimate_broadcast_bytes(keys_df),
            **{name: F.collect_set(F.col(name).cast("string")) for name in key_dates},
        )
        self._count = metrics.pop("key_count")
        self._is_small = metrics.pop("size") <= KEY_BROADCAST_BYTES
        self._dates = _date_predicate(
            {
                name: [F.lit(date).cast(batch.schema[name].dataType) for date in dates]
                for name, dates in metrics.items()
            }
        )
        self.rows = self._hinted(self._hashed.select(*keys))

    def _hinted(self, keys_df: DataFrame) -> DataFrame:
        return F.broadcast(keys_df) if self._is_small else keys_df

    def among(self, history: DataFrame) -> DataFrame:
        """Return the rows of a stored ``history`` table that match a batch key."""
        if not self._count:
            return history.limit(0)
        history = history.filter(self._dates)
        if self._is_small:
            return semi_join(history, self.rows, self.keys)
        # The optimizer only injects a Bloom filter if the build side has a predicate, so add an always-true one.
        build_side = self._hashed.filter(F.col("_wanted_hash") >= -(1 << 63))
        build_side = build_side.select(
            "_wanted_hash", F.struct(*self.keys).alias("_wanted")
        )
        key_conditions = [
            F.col(key).eqNullSafe(F.col("_wanted")[key]) for key in self.keys
        ]
        key_hash = F.xxhash64(
            *(F.col(field.name).try_cast(field.dataType) for field in self.rows.schema)
        )
        matched = history.join(
            build_side,
            [key_hash == F.col("_wanted_hash"), *key_conditions],
            "left_semi",
        )
        return materialize(matched, _bloom_settings(self._count))

    def outside(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` that do not match any batch key."""
        return unseen(rows, self.rows, self.keys)

    def unstored(self, batch: DataFrame, history: DataFrame) -> DataFrame:
        """Return the rows of ``batch`` whose key is not in ``history``."""
        return unseen(
            batch,
            self._hinted(self.among(history.select(self.columns)).distinct()),
            self.keys,
        )


def concerning(history: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of a stored ``history`` table whose ``keys`` exist in ``batch``."""
    return BatchKeys(batch, keys).among(history)
