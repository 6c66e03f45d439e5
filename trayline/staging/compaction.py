"""Compact each hour's small JSON files into a few line-delimited files.

Output is written directly to ``<entity>/compacted/yyyy/MM/dd/HH``, where any tool can read it. Raw hour
folders are append-only, so reruns are idempotent: they add only the missing lines. The file ledger stores
a hash of each file's line, so missing lines can be identified without rereading processed files.
"""

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.functions.numbers import fill_nulls_with_zero
from trayline.jobs import job
from trayline.operators.reshape import create_empty_df, union_all
from trayline.session import map_concurrently
from trayline.sources.bookkeeping import OPEN_HOURS, FolderRegistry, in_folders
from trayline.sources.feeds import extract_folder_hour
from trayline.sources.landing import RAW_ENTITIES, LandingZone, read_ledger_entries
from trayline.sources.warehouse import Warehouse

# Holds compaction registries and temporary files, relative to the landing folder.
_WORK_FOLDER = "_compaction"
_LEDGER_SCHEMA = "bronze_folderpath string, file_path string, size long, line_digest binary, is_unreadable boolean"
_SUMMARY_SCHEMA = """hour_folder string, compacted_folder string, total_source_files long, failed_file_count long,
    line_count long, char_count long, output_file_count long"""


def _body_as_line() -> Column:
    return F.trim(F.replace(F.replace("body", F.lit("\r")), F.lit("\n")))


def _hash_line(line: Column | str) -> Column:
    return F.unhex(F.md5(line)).alias("line_digest")


def compaction_ledger_columns() -> list[Column]:
    """Return the per-file ledger columns that :func:`compact` requires."""
    return [_hash_line(_body_as_line()), F.isnull("body").alias("is_unreadable")]


def _read_ledger(registry: FolderRegistry, hour_folders: Sequence[str]) -> DataFrame:
    ledger_df = read_ledger_entries(registry, hour_folders)
    return (
        create_empty_df(registry.warehouse.spark, _LEDGER_SCHEMA)
        if ledger_df is None
        else ledger_df
    )


def _compacted_folder_path(hour_folder: str) -> str:
    return hour_folder.replace("/raw/", "/compacted/", 1)


def _filter_compacted_folders(
    landing: LandingZone, hour_folders: Sequence[str]
) -> list[str]:
    return [
        folder
        for folder in hour_folders
        if landing.files.exists(_compacted_folder_path(folder))
    ]


def read_compacted(landing: LandingZone, hour_folders: Sequence[str]) -> DataFrame:
    """Read the compacted lines for raw hour folders as ``body``, ``file_path`` and the raw ``bronze_folderpath``."""
    paths = [
        f"{landing.files.root}/{_compacted_folder_path(folder)}"
        for folder in _filter_compacted_folders(landing, hour_folders)
    ]
    if not paths:
        return create_empty_df(
            landing.spark, "body string, file_path string, bronze_folderpath string"
        )
    file_path = F.regexp_extract(
        "_metadata.file_path", r"[^/]+/compacted/[0-9/]{13}/[^/]+$", 0
    )
    lines_df = (
        landing.spark.read.text(paths)
        .select("value", file_path)
        .toDF("body", "file_path")
    )
    return lines_df.withColumn(
        "bronze_folderpath",
        F.regexp_replace("file_path", "/compacted/(.{13}).*", "/raw/$1"),
    )


def _find_missing_lines(
    lines_df: DataFrame, ledger_df: DataFrame, compacted_df: DataFrame
) -> DataFrame:
    """Return the new lines still missing from the output, by comparing expected and actual counts per line.

    Expected counts cover the new files and those in the ledger. A late file identical to an earlier one
    therefore adds its line, while a line already published by an interrupted run is not added again.
    Earlier lines are shuffled only as hashes, and counts are pre-aggregated before the shuffle.
    """
    new_df = lines_df.select("*", _hash_line("body"))
    processed_df = ledger_df.select(
        "bronze_folderpath", "file_path", "line_digest"
    ).distinct()
    expected_df = union_all(
        [new_df, processed_df.join(new_df, ["file_path", "line_digest"], "left_anti")]
    )
    actual_df = compacted_df.select("bronze_folderpath", _hash_line("body"))
    signed_counts_df = union_all(
        [
            expected_df.withColumn("copies", F.lit(1)),
            actual_df.withColumn("copies", F.lit(-1)),
        ]
    )
    missing_counts_df = signed_counts_df.groupBy(
        "bronze_folderpath", "line_digest"
    ).agg(
        F.max("body").alias("body"),
        F.least(F.sum("copies"), F.count("body")).alias("copies"),
    )
    return missing_counts_df.filter("copies > 0").selectExpr(
        "bronze_folderpath", "body", "explode(sequence(1, copies)) AS copy"
    )


def compact(
    landing: LandingZone,
    registry: FolderRegistry,
    files_df: DataFrame,
    hour_folders: Sequence[str],
) -> None:
    """Append the lines from ``files_df`` missing from each hour's output, publishing each file atomically.

    All other files in these hours must be in the ledger of ``registry``, with their :func:`compaction_ledger_columns`.
    """
    lines_df = files_df.select(
        "bronze_folderpath", "file_path", _body_as_line().alias("body")
    ).filter("body <> ''")
    if compacted_hours := _filter_compacted_folders(landing, hour_folders):
        missing_df = _find_missing_lines(
            lines_df.filter(in_folders(compacted_hours)),
            _read_ledger(registry, compacted_hours),
            read_compacted(landing, compacted_hours),
        )
        lines_df = union_all(
            [lines_df.filter(~in_folders(compacted_hours)), missing_df]
        )

    temp_folder = f"{_WORK_FOLDER}/draft-{uuid.uuid4().hex}"
    hourly_df = lines_df.select(
        "body", F.translate("bronze_folderpath", "/", "-").alias("hour")
    ).hint("rebalance", "hour")
    hourly_df.write.partitionBy("hour").text(
        f"{landing.files.make_temporary_folder(temp_folder)}/lines"
    )
    for path in landing.files.glob(f"{temp_folder}/lines/hour=*/part-*"):
        *_, hour_partition, file_name = path.split("/")
        landing.files.publish(
            path,
            f"{_compacted_folder_path(hour_partition.removeprefix('hour=').replace('-', '/'))}/{file_name}",
        )


def _build_summary(
    landing: LandingZone,
    registry: FolderRegistry,
    files_df: DataFrame,
    hour_folders: Sequence[str],
) -> DataFrame:
    processed_df = _read_ledger(registry, hour_folders).join(
        files_df, "file_path", "left_anti"
    )
    # A file that has grown has one ledger entry per size, so deduplicate to the largest.
    processed_df = processed_df.groupBy("bronze_folderpath", "file_path").agg(
        F.expr("max_by(is_unreadable, size) AS failed")
    )
    all_files_df = processed_df.union(
        files_df.select("bronze_folderpath", "file_path", F.isnull("body"))
    )
    source_counts_df = all_files_df.groupBy("bronze_folderpath").agg(
        F.count("*").alias("total_source_files"),
        F.count_if("failed").alias("failed_file_count"),
    )
    output_counts_df = (
        read_compacted(landing, hour_folders)
        .groupBy("bronze_folderpath")
        .agg(
            F.count("*").alias("line_count"),
            F.expr("sum(length(body)) AS char_count"),
            F.count_distinct("file_path").alias("output_file_count"),
        )
    )
    summary_df = source_counts_df.join(
        output_counts_df, "bronze_folderpath", "left"
    ).withColumns(fill_nulls_with_zero(*output_counts_df.columns[1:]))
    return summary_df.selectExpr(
        "bronze_folderpath AS hour_folder",
        "replace(bronze_folderpath, '/raw/', '/compacted/') AS compacted_folder",
        *summary_df.columns[1:],
    )


@job
def compact_hours(
    spark: SparkSession, landing_dir: str, hour_folders: Sequence[str] | None = None
) -> DataFrame:
    """Compact the given raw hour folders, or all closed hours with new files, so readers open fewer files.

    Each document becomes one line, whether or not it is valid. Unreadable files are counted and skipped,
    and raw files are retained. An open hour is compacted only when explicitly requested, since each run
    would add another output file. Requested hours are read in full; otherwise only new files are read.
    Returns one summary row per processed hour that has files, with output counts read back from storage.
    """
    requested = [folder.strip("/").partition("/raw/") for folder in hour_folders or ()]
    if any(entity not in RAW_ENTITIES for entity, _, _ in requested):
        raise ValueError(
            f"Expected folders like orders/raw/2026/03/16/07, got {hour_folders}"
        )
    landing = LandingZone(spark, landing_dir)
    registry_warehouse = Warehouse(spark, f"{landing.files.root}/{_WORK_FOLDER}")
    summaries = [create_empty_df(spark, _SUMMARY_SCHEMA)]

    def compact_batch(
        registry: FolderRegistry, files_df: DataFrame, folders: Sequence[str]
    ) -> None:
        compact(landing, registry, files_df, folders)
        summaries.append(_build_summary(landing, registry, files_df, folders))

    def compact_entity(entity: str) -> None:
        closed_hours = [
            extract_folder_hour(folder)
            for folder in landing.expected_folders(entity)[:-OPEN_HOURS]
        ]
        hours = (
            [hour for name, _, hour in requested if name == entity]
            if requested
            else closed_hours
        )
        if hours:
            registry = FolderRegistry(registry_warehouse, entity)
            landing.take_pending(
                entity,
                registry,
                partial(compact_batch, registry),
                hours,
                bool(requested),
                compaction_ledger_columns(),
            )

    map_concurrently(spark, compact_entity, RAW_ENTITIES)
    return union_all(summaries)
