"""Executor-side reads and writes for Parquet datasets with many small ``name=value`` partitions.

Spark's file sources move and list every folder on the driver, and on a mounted filesystem Hadoop spawns a process
per file and folder to set permissions. On mounted filesystems, tasks therefore read and write their own partitions
with Arrow. Other stores use the session's connectors. Both produce the same layout, readable by any Parquet reader.
"""

import os
import re
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trayline.operators.merge import semi_join
from trayline.operators.skew import broadcast_if_few

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterable[pa.RecordBatch]

_MOUNTED = "file:"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_RESERVED_CHARS_PATTERN = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_ROWS_PER_BATCH = 10_000


def _get_partition_location(
    root: str, values: Mapping[str, str | None]
) -> tuple[str, str]:
    """Return a partition's folder and file prefix. Empty strings and nulls share a folder but differ in prefix."""
    folder, prefix = root, "part-"
    for column, value in values.items():
        folder += f"/{column}=" + _RESERVED_CHARS_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", value or _HIVE_DEFAULT_PARTITION
        )
        prefix = f"empty-{column}-{prefix}" if value == "" else prefix
    return folder, prefix


def _split_by_partition(
    batches: Batches, levels: list[str], schema: pa.Schema
) -> Iterator[tuple[dict, pa.RecordBatch]]:
    """Split batches sorted by ``levels`` at partition boundaries, yielding (partition values, batch) pairs."""
    for batch in filter(len, batches):
        offsets = sorted(
            {
                0,
                *(
                    end
                    for column in levels
                    for end in pc.run_end_encode(batch[column]).run_ends.to_pylist()
                ),
            }
        )
        data_batch = batch.select(schema.names).cast(schema)
        for values, (start, end) in zip(
            batch.select(levels).take(offsets[:-1]).to_pylist(), pairwise(offsets)
        ):
            yield values, data_batch[start:end]


def _write(
    root: str, levels: list[str], schema: pa.Schema, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Write each file atomically, named by Spark partition ID, so task retries do not duplicate rows."""
    task_context = TaskContext.get()
    for values, partition_batches in groupby(
        _split_by_partition(batches, levels, schema), itemgetter(0)
    ):
        folder, prefix = _get_partition_location(root, values)
        os.makedirs(folder, exist_ok=True)
        temp_path = f"{folder}/.draft-{task_context.taskAttemptId()}"
        with pa.OSFile(temp_path, "wb") as file, pa.BufferedOutputStream(
            file, 1 << 16
        ) as stream:
            with pq.ParquetWriter(stream, schema, store_schema=False) as writer:
                for _, batch in partition_batches:
                    writer.write_batch(batch)
        os.replace(
            temp_path, f"{folder}/{prefix}{task_context.partitionId():05d}.parquet"
        )
    return iter(())


def _stored(
    root: str, column_names: list[str], slices: Batches
) -> Iterator[pa.RecordBatch]:
    for folder, prefix in (
        _get_partition_location(root, values)
        for batch in slices
        for values in batch.to_pylist()
    ):
        for file_name in os.listdir(folder):
            if file_name.startswith(prefix):
                with pa.OSFile(f"{folder}/{file_name}") as file:
                    yield from pq.ParquetFile(file).iter_batches(
                        _ROWS_PER_BATCH, columns=column_names, use_threads=False
                    )


def _read_batches(
    root: str, schema: pa.Schema, slices: Batches
) -> Iterator[pa.RecordBatch]:
    """Read the partitions listed in ``slices``, combining rows from small files into larger batches."""
    buffer, row_count = [], 0
    for batch in _stored(root, schema.names, slices):
        buffer.append(
            batch if batch.schema == schema else batch.select(schema.names).cast(schema)
        )
        if (row_count := row_count + len(batch)) >= _ROWS_PER_BATCH:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer, row_count = [], 0
    yield from pa.Table.from_batches(buffer, schema).combine_chunks().to_batches()


def write_partitions(rows: DataFrame, folder: str, levels: Sequence[str]) -> None:
    """Write ``rows`` under the fully qualified ``folder``, partitioned by the string columns in ``levels``.

    The partitions must not already exist.
    """
    rows = rows.hint("rebalance", *levels)
    if not folder.startswith(_MOUNTED):
        rows.write.mode("append").partitionBy(*levels).parquet(folder)
        return
    os.makedirs(root := folder.removeprefix(_MOUNTED), exist_ok=True)
    write_fn = partial(
        _write,
        root,
        list(levels),
        to_arrow_schema(rows.drop(*levels).schema.toNullable()),
    )
    rows.sortWithinPartitions(*levels).mapInArrow(write_fn, "nothing int").collect()


def read_partitions(slices: DataFrame, folder: str, columns: StructType) -> DataFrame:
    """Read ``columns`` from the existing partitions listed in ``slices``, which has one column per partition key."""
    spark = slices.sparkSession
    if not folder.startswith(_MOUNTED):
        rows = spark.read.schema(StructType([*columns, *slices.schema])).parquet(folder)
        return semi_join(rows, broadcast_if_few(slices), slices.columns).select(
            columns.names
        )
    read_fn = partial(
        _read_batches, folder.removeprefix(_MOUNTED), to_arrow_schema(columns)
    )
    return slices.repartition(
        spark.sparkContext.defaultParallelism, *slices.columns
    ).mapInArrow(read_fn, columns)
