"""Test helpers for collecting results, writing small feeds, and running the reference SQL in DuckDB."""

import json
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trayline.portable_sql import SqlLibrary
from trayline.sources.schemas import FEED_SCHEMAS

SQL = SqlLibrary()


@cache
def _arrow_schema(feed):
    return to_arrow_schema(StructType.fromDDL(FEED_SCHEMAS[feed]))


def write_feed(feed, records, path):
    """Write dicts to a single Parquet file using the feed's schema. Missing fields are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, _arrow_schema(feed)), path)


def write_files(root, contents):
    """Write text or bytes to paths relative to ``root``."""
    for relative_path, content in contents.items():
        path = root / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())


def frame(spark, schema, records):
    """Create a DataFrame from tuples and a DDL schema."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, record)) for record in records], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def to_multiset(records):
    """Return a Counter of rows for order-independent comparison, with floats rounded to 9 decimal places."""
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in records
    )


def rows(df, *expressions):
    """Collect SQL expressions as sorted tuples, nulls first, or as scalars for a single expression."""
    records = [tuple(row) for row in df.selectExpr(*(expressions or ["*"])).collect()]
    records.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in records] if len(expressions) == 1 else records


def collect_by_key(df, key, *expressions):
    """Collect a dict mapping each key to its row's value or tuple of values, asserting that keys are unique."""
    records = rows(df, key, *expressions)
    values_by_key = {
        row[0]: row[1] if len(expressions) == 1 else row[1:] for row in records
    }
    assert len(values_by_key) == len(records), f"{key} repeats"
    return values_by_key


def connect_duckdb(folder, **filters):
    """Open a DuckDB connection with a view of each table in ``folder``, optionally filtered by a SQL predicate."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        predicate = filters.get(path.stem, "true")
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}' WHERE {predicate}"
        )
    return connection


def run_reference_sql(connection, name, select="SELECT * FROM stated"):
    """Run ``select`` with the library's SQL file ``name`` exposed as the CTE ``stated`` and return the rows."""
    return connection.execute(
        f"WITH stated AS ({SQL.statement(name)}) {select}"
    ).fetchall()


@contextmanager
def computed_ahead(request, compute):
    """Yield futures of ``compute(name)`` for the module's selected tests.

    The jobs run concurrently because a single small job leaves most cores idle.
    """
    selected = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    pool = ThreadPoolExecutor(4)
    try:
        names = dict.fromkeys(item.callspec.params["name"] for item in selected)
        yield {name: pool.submit(compute, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)


def get_physical_plan(df):
    """Return the formatted physical plan, with filter lists untruncated."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def written_plans():
    """Capture (path, physical plan) for every Parquet write inside the block, from any thread."""
    plans = []
    original_parquet = DataFrameWriter.parquet
    original_save = DataFrameWriter.saveAsTable

    def record_and_write(writer, path, **options):
        plans.append((path, get_physical_plan(writer._df)))
        original_parquet(writer, path, **options)

    def record_and_save(writer, name, **options):
        plans.append((f"/{name.rpartition('_')[0]}/", get_physical_plan(writer._df)))
        original_save(writer, name, **options)

    with patch.multiple(
        DataFrameWriter, parquet=record_and_write, saveAsTable=record_and_save
    ):
        yield plans


@contextmanager
def task_totals(spark, folder):
    """Yield a Counter of the block's task metrics: ``shuffled_bytes``, ``shuffled_rows`` and ``rows_read``.

    It is populated on exit from a Spark event log written to ``folder``, which must not already exist.
    """
    context = spark._jsc.sc()
    jvm = spark._jvm
    totals = Counter()
    folder.mkdir()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield totals
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "log").read_text().splitlines():
        if metrics := json.loads(line).get("Task Metrics"):
            totals["shuffled_bytes"] += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            totals["shuffled_rows"] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            totals["rows_read"] += metrics["Input Metrics"]["Records Read"]
