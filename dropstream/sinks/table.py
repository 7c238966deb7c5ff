"""The target table: Parquet, partitioned by UTC ingest day and by commit.

Layout::

    <table>/ingest_date=2025-03-01/commit_id=<query id>-<batch id>/part-*.parquet

Every write carries a ``commit_id`` of its own and replaces only its own
partitions (dynamic partition overwrite). A retried commit therefore replaces
what it wrote before and never duplicates rows, while a new commit always
appends. Rows already in the table are never truncated or updated by an
append.

Rows that a stored folder holds are never changed in place. Compaction and other
rewrites write a new folder ``commit_id=rewritten-<uuid>`` per day and then add
the folders it replaces to the list under ``_replaced``. That one small file is the
switch: a reader takes the list first, so it sees either the old folders or the
new one. Each row keeps its original commit in the data column
``source_commit_id``, and :func:`read_table` folds it back into ``commit_id``.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from typing import Optional

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropstream.schema import (
    COMMIT_ID,
    DAY_ROW_COLUMNS,
    INGEST_DATE,
    PARTITION_COLUMNS,
    TABLE_SCHEMA,
)
from dropstream.sinks import fs

SOURCE_COMMIT_ID = "source_commit_id"
MESSAGE_ID = "message_id"
REWRITTEN_PREFIX = "rewritten-"

# What is stored in data files: the table schema, the original commit of rewritten rows, and
# the message of rows that the ingest wrote once per message.
STORED_SCHEMA = T.StructType(
    TABLE_SCHEMA.fields + [T.StructField(SOURCE_COMMIT_ID, T.StringType()), T.StructField(MESSAGE_ID, T.StringType())]
)
STORED_COLUMNS = tuple(STORED_SCHEMA.fieldNames())

# The list of replaced folders, hidden from plain readers by its name.
REPLACED = "_replaced"
REPLACED_SCHEMA = f"{INGEST_DATE} date, {COMMIT_ID} string, rewrite string, replaced_at timestamp"


class TableLayoutError(ValueError):
    """The existing table does not have the declared columns and types."""


def _type_name(dt: T.DataType) -> str:
    return dt.simpleString()


def expected_columns() -> list[tuple[int, str, str]]:
    return [(i + 1, f.name, _type_name(f.dataType)) for i, f in enumerate(TABLE_SCHEMA.fields)]


def found_schema(spark: SparkSession, path: str) -> Optional[T.StructType]:
    """Schema of the table on disk, or None if it holds no data yet.

    One data file's footer and its folder names (read relative to the table
    root) give the columns and partition types, so the check does not list
    every partition of a large table.
    """
    sample = fs.first_data_file(spark, path)
    if sample is None:
        return None
    if not fs.is_dir(spark, path):
        return spark.read.parquet(path).schema
    return spark.read.option("basePath", path).parquet(sample).schema


def schema_report(spark: SparkSession, path: str) -> DataFrame:
    """One row per declared column: position, column_name, expected_type,
    found_type (exact, case-sensitive name match; null if absent) and matches."""
    found = found_schema(spark, path)
    found_types = {f.name: _type_name(f.dataType) for f in found.fields} if found else {}
    rows = [
        (pos, name, exp, found_types.get(name), found_types.get(name) == exp)
        for pos, name, exp in expected_columns()
    ]
    schema = "position int, column_name string, expected_type string, found_type string, matches boolean"
    return spark.createDataFrame(rows, schema)


def check_layout(spark: SparkSession, path: str) -> None:
    """Refuse to write into an existing table whose columns or types differ."""
    found = found_schema(spark, path)
    if found is None:
        return
    types = {f.name: _type_name(f.dataType) for f in found.fields}
    bad = [
        f"{name}: expected {exp}, found {types.get(name)}"
        for _, name, exp in expected_columns()
        if types.get(name) != exp
    ]
    if bad:
        raise TableLayoutError("table at %s does not match the declared layout: %s" % (path, "; ".join(bad)))


def create_table(spark: SparkSession, path: str, catalog_name: Optional[str] = None) -> None:
    """Create the table folder if missing; optionally register it in the catalog."""
    if not fs.exists(spark, path):
        fs.mkdirs(spark, path)
    if catalog_name:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in TABLE_SCHEMA.fields)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {catalog_name} ({cols}) USING parquet "
            f"PARTITIONED BY ({INGEST_DATE}, {COMMIT_ID}) LOCATION '{path}'"
        )


def _partition_spec(day: str, commit: str) -> str:
    return f"PARTITION ({INGEST_DATE}='{day}', {COMMIT_ID}='{commit}')"


def register_partitions(spark: SparkSession, catalog_name: Optional[str], path: str, commit: str) -> None:
    """Add the folders a commit wrote to the catalog table, if one is used.

    A catalog table reads only registered partitions; the folders are found
    by one glob on the table (metadata only).
    """
    if not catalog_name:
        return
    written = fs.glob_dirs(spark, f"{path}/{INGEST_DATE}=*/{COMMIT_ID}={commit}")
    days = [d.rstrip("/").rsplit("/", 2)[-2].split("=", 1)[1] for d in written]
    if days:
        specs = " ".join(_partition_spec(day, commit) for day in sorted(days))
        spark.sql(f"ALTER TABLE {catalog_name} ADD IF NOT EXISTS {specs}")


def new_commit_id(prefix: str = "batch") -> str:
    return f"{prefix}-{uuid.uuid4()}"


def write_partitions(df: DataFrame, path: str) -> None:
    """Write ``df`` by ingest day and commit, replacing only the folders it has rows for."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )


def write_commit(
    rows: DataFrame, path: str, commit_id: str, check: bool = True, catalog_name: Optional[str] = None
) -> None:
    """Append ``rows`` (data columns plus ``ingest_date``, and where they have them
    ``source_commit_id`` and ``message_id``) under ``commit_id``.

    The table is created when missing and its layout is checked when present.
    Writing the same commit again replaces only that commit's files; a new
    commit adds its rows beside everything already stored. With
    ``catalog_name`` the table is also registered and the commit's partitions
    added to it.
    """
    spark = rows.sparkSession
    create_table(spark, path, catalog_name)
    if check:
        check_layout(spark, path)
    kept = [c for c in (SOURCE_COMMIT_ID, MESSAGE_ID) if c in rows.columns]
    out = rows.select(*DAY_ROW_COLUMNS, *kept).withColumn(COMMIT_ID, F.lit(commit_id))
    write_partitions(out, path)
    register_partitions(spark, catalog_name, path, commit_id)


def write_rows_with_commits(rows: DataFrame, path: str, check: bool = True) -> None:
    """Store rows that already carry their own ``commit_id`` (an export or a
    copy of an earlier table), keeping each row's commit."""
    spark = rows.sparkSession
    create_table(spark, path)
    if check:
        check_layout(spark, path)
    # Rows of a small commit arrive together and fill one file; a large one is split.
    evened = rows.select(*DAY_ROW_COLUMNS, COMMIT_ID).hint("rebalance", *map(F.col, PARTITION_COLUMNS))
    write_partitions(evened, path)


def import_rows(rows: DataFrame, path: str, name: str) -> str:
    """Append rows that carry their own ``commit_id``, such as the history of another table, as one commit.

    Each ingest day gets one new folder, however many commits the rows have: a folder for
    each would cost a file and a move, which soon takes longer than writing the rows.
    :func:`read_table` gives every row its own commit. Importing again under the same
    ``name`` replaces the rows of the first time. Returns the new folders' commit.
    """
    commit = f"import-{name}"
    kept = rows.select(*DAY_ROW_COLUMNS, F.col(COMMIT_ID).alias(SOURCE_COMMIT_ID))
    write_commit(kept.hint("rebalance", F.col(INGEST_DATE)), path, commit)
    return commit


LISTING_THRESHOLD_CONF = "spark.sql.sources.parallelPartitionDiscovery.threshold"


@contextmanager
def parallel_listing(spark: SparkSession):
    """While open, Spark lists the folders of a read in parallel tasks.

    Otherwise it lists them on the driver, one call at a time, when the read
    names few paths, however many folders lie beneath them; a table with a
    commit folder per micro-batch holds thousands. Folders are listed when the
    DataFrame is made, so the setting is put back right after.
    """
    before = spark.conf.get(LISTING_THRESHOLD_CONF)
    spark.conf.set(LISTING_THRESHOLD_CONF, "1")
    try:
        yield spark.read
    finally:
        spark.conf.set(LISTING_THRESHOLD_CONF, before)


def replaced_folders(spark: SparkSession, path: str) -> DataFrame:
    """The ``(ingest_date, commit_id)`` folders that rewrites have replaced."""
    if not fs.exists(spark, f"{path}/{REPLACED}"):
        return spark.createDataFrame([], REPLACED_SCHEMA)
    return spark.read.schema(REPLACED_SCHEMA).parquet(f"{path}/{REPLACED}")


def _folder_value(name: str) -> Column:
    """The value of ``name`` in the path of each row's file, as in ``.../name=value/...``."""
    value = F.substring_index(F.substring_index("_metadata.file_path", f"/{name}=", -1), "/", 1)
    # Special characters are coded as %3A twice, in the folder's name and in its path; a plus sign stands for itself.
    plain = value
    for _ in range(2):
        plain = F.url_decode(F.replace(plain, F.lit("+"), F.lit("%2B")))
    return F.when(value.contains("%"), plain).when(value != "__HIVE_DEFAULT_PARTITION__", value)


def _load_crowded(reader, schema: T.StructType, folders: list) -> DataFrame:
    """Rows of very many commit folders, each with the ingest day and commit in the path of its file.

    Spark can find these two columns itself and then needs no work for each row, but the time for that
    grows with the square of the number of commit folders: with a hundred thousand it is most of a read.
    """
    stored = T.StructType([f for f in schema if f.name not in PARTITION_COLUMNS])
    found = reader.schema(stored).option("recursiveFileLookup", "true").load(folders)
    return found.select(
        *stored.names,
        _folder_value(INGEST_DATE).cast("date").alias(INGEST_DATE),
        _folder_value(COMMIT_ID).alias(COMMIT_ID),
    )


def _load_current(
    reader, spark: SparkSession, path: str, schema: T.StructType, days: Optional[list] = None, crowded: bool = False
) -> Optional[DataFrame]:
    """``reader`` on the folders that make up the table now; None if there are none.

    The list of replaced folders is taken before Spark lists files. A rewrite that
    ends in between stays invisible to this reader, and what it replaced is still there.
    Day folders are named one by one, so Spark lists each in its own task; a flat export
    (a file, or a folder without day folders) is read as it is. ``crowded`` suits very many commit folders.
    """
    gone: dict[str, set] = {}
    if fs.exists(spark, f"{path}/{REPLACED}"):
        for r in replaced_folders(spark, path).select(INGEST_DATE, COMMIT_ID, "rewrite").collect():
            gone.setdefault(f"{INGEST_DATE}={r[INGEST_DATE]}", set()).add(f"{COMMIT_ID}={r[COMMIT_ID]}")
            gone.setdefault("", set()).add(r["rewrite"])
    finished = sorted(gone.pop("", set()))
    name = lambda folder: folder.rstrip("/").rsplit("/", 1)[-1]
    if days is None:
        day_dirs = [d for d in fs.list_dirs(spark, path) if name(d).startswith(f"{INGEST_DATE}=")]
        if not day_dirs:
            return reader.schema(schema).load(path)
    else:
        named = [f"{path}/{INGEST_DATE}={d.isoformat()}" for d in sorted(set(days))]
        day_dirs = [p for p in named if fs.exists(spark, p)]
    folders = []
    for day in day_dirs:
        old = gone.get(name(day))
        folders += [f"{day}/{c}" for c in fs.list_names(spark, day) if c.startswith(f"{COMMIT_ID}=") and c not in old] if old else [day]
    if not folders:
        return None
    found = _load_crowded(reader, schema, folders) if crowded else reader.schema(schema).option("basePath", path).load(folders)
    rewritten = F.col(COMMIT_ID).cast("string").startswith(REWRITTEN_PREFIX)
    return found.filter(~rewritten | F.col(COMMIT_ID).cast("string").isin(finished))


def read_current(spark: SparkSession, path: str, schema, days: Optional[list] = None, crowded: bool = False) -> DataFrame:
    """The rows of a folder laid out by ingest day and commit, without what rewrites have replaced."""
    nothing = spark.createDataFrame([], schema)
    with parallel_listing(spark) as read:
        found = _load_current(read.format("parquet"), spark, path, nothing.schema, days, crowded)
    return found.select(*nothing.columns) if found is not None else nothing


def read_stored(spark: SparkSession, path: str, days: Optional[list] = None, crowded: bool = False) -> DataFrame:
    """Rows as stored: the folder's ``commit_id`` and the ``source_commit_id`` column."""
    return read_current(spark, path, STORED_SCHEMA, days, crowded)


def read_table(
    spark: SparkSession, path: str, with_commit: bool = False, days: Optional[list] = None, with_message: bool = False
) -> DataFrame:
    """Read the table: data columns and ``ingest_date``, plus ``commit_id`` and ``message_id`` if asked.

    The declared schema is used, so nothing is inferred from files. Rows of
    rewritten folders report the commit that first wrote them. With ``days``
    only those ingest-day folders are listed and read: a path-based table is
    listed in full before a filter can prune it, so naming the days keeps a
    report on a few days of a long history from listing every commit folder.
    Folders are listed by parallel tasks (see :func:`parallel_listing`).
    """
    cols = [F.col(c) for c in DAY_ROW_COLUMNS]
    if with_commit:
        cols.append(F.coalesce(F.col(SOURCE_COMMIT_ID), F.col(COMMIT_ID)).alias(COMMIT_ID))
    if with_message:
        cols.append(F.col(MESSAGE_ID))
    return read_stored(spark, path, days).select(*cols)


def replace_folders(path: str, rows: DataFrame, replaced: DataFrame) -> str:
    """Put ``rows``, as read from the stored folders, in the place of the ``replaced`` ones.

    ``rows`` must hold the complete new content of the ``(ingest_date, commit_id)``
    folders in ``replaced``. Each day gets one new folder with files of about the session's
    advisory partition size. Readers switch when the list of replaced folders gets its new
    file, which Spark moves into place whole. A rewrite that is lost before that leaves
    folders that no reader takes, and can simply be run again. Replaced folders stay on
    disk. Run one rewrite of a table at a time; appends may go on. Returns the new folders' name.
    """
    rewrite = new_commit_id(REWRITTEN_PREFIX.rstrip("-"))
    kept = rows.withColumn(SOURCE_COMMIT_ID, F.coalesce(SOURCE_COMMIT_ID, COMMIT_ID)).withColumn(COMMIT_ID, F.lit(rewrite))
    write_partitions(kept.hint("rebalance", F.col(INGEST_DATE)), path)
    gone = replaced.select(INGEST_DATE, COMMIT_ID, F.lit(rewrite).alias("rewrite"), F.current_timestamp().alias("replaced_at"))
    gone.coalesce(1).write.mode("append").parquet(f"{path}/{REPLACED}")
    return rewrite


def withdraw_messages(stored: DataFrame, path: str, ids: DataFrame, keep_commit: str) -> None:
    """Take the rows of the messages in ``ids`` out of all commits but ``keep_commit``.

    ``stored`` is the current content of ``path``. Only folders that hold such a row are rewritten.
    """
    older = stored.filter(F.coalesce(SOURCE_COMMIT_ID, COMMIT_ID) != keep_commit)
    touched = older.join(ids, MESSAGE_ID, "left_semi").select(INGEST_DATE, COMMIT_ID).distinct().checkpoint()
    if not touched.isEmpty():
        content = older.join(touched, [INGEST_DATE, COMMIT_ID], "left_semi").join(ids, MESSAGE_ID, "left_anti")
        replace_folders(path, content.select(*stored.columns), touched)


def stored_files(spark: SparkSession, path: str, days: Optional[list] = None) -> DataFrame:
    """``(ingest_date, commit_id, length)`` of each data file that readers take now.

    Files are listed with Spark's ``binaryFile`` source, which discovers the folders in
    parallel and opens no file when its content is not selected.
    """
    nothing = spark.createDataFrame([], f"{INGEST_DATE} date, {COMMIT_ID} string, length bigint")
    schema = T.StructType.fromDDL(
        f"path string, modificationTime timestamp, length bigint, content binary, {INGEST_DATE} date, {COMMIT_ID} string"
    )
    with parallel_listing(spark) as read:
        found = _load_current(read.format("binaryFile").option("pathGlobFilter", "*.parquet"), spark, path, schema, days, True)
    if found is None:
        return nothing
    # Spark plans a task for every few files, as if it had to open them.
    return found.select(*nothing.columns).coalesce(int(spark.conf.get("spark.sql.shuffle.partitions")))


def compact(spark: SparkSession, path: str, days: Optional[list] = None) -> dict:
    """Rewrite each ingest day into a few large files, rows unchanged.

    All commits of a day merge into one folder and each row keeps its original
    commit. Days with a single folder are left as they are, and ``days`` limits the
    job to some days. Commits that arrive while the job runs are not read and stay in
    place, so a running ingest can keep appending. Returns the number of days
    rewritten and of commit folders read.
    """
    check_layout(spark, path)
    # Folders come from one listing, which opens no file: with thousands of small files, opening takes the time.
    files = stored_files(spark, path, days)
    folders = files.select(INGEST_DATE, COMMIT_ID).distinct()
    crowded = folders.groupBy(INGEST_DATE).agg(F.count(COMMIT_ID).alias("folders")).filter("folders > 1").collect()  # one row per day
    if not crowded:
        return {"days": 0, "folders": 0, "rewrite": None}
    crowded_days = [r[INGEST_DATE] for r in crowded]
    merged = folders.filter(F.col(INGEST_DATE).isin(crowded_days))
    # Rows are read later than the folders were listed; those of newer commits are left out here and stay in place.
    stored = read_stored(spark, path, crowded_days, True).join(merged, [INGEST_DATE, COMMIT_ID], "left_semi")
    rewrite = replace_folders(path, stored, merged)
    return {"days": len(crowded), "folders": sum(r["folders"] for r in crowded), "rewrite": rewrite}


def layout_report(spark: SparkSession, path: str) -> DataFrame:
    """Per ingest day: commit folders, data files and bytes on disk.

    Replaced folders are left out, as in every read. Days with many commit folders
    or small files are the ones to compact.
    """
    return stored_files(spark, path).groupBy(INGEST_DATE).agg(
        F.countDistinct(COMMIT_ID).alias("commit_folders"),
        F.count(F.lit(1)).alias("files"),
        F.sum("length").cast("bigint").alias("bytes"),
    )
