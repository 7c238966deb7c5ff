"""Appends, retries, layout checks, compaction and backfill on a small table."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dropstream.schema import DAY_ROW_SCHEMA, GRID_SCHEMA, TABLE_SCHEMA
from dropstream.sinks import fs
from dropstream.sinks import maintenance as MAINT
from dropstream.sinks import table as TBL
from tests.compare import normalize


def rows(spark, items):
    return spark.createDataFrame(items, DAY_ROW_SCHEMA)


def row(job, day, lat=-26.55, lon=153.25, elev=0.0):
    """A made-up table row."""
    return (job, dt.date(2025, 3, 1), "1 ", "N", 5, "9", lat, lon, elev, day)


D1, D2 = dt.date(2025, 3, 1), dt.date(2025, 3, 2)


def test_append_creates_keeps_and_retries(spark, tmp_path):
    table = str(tmp_path / "t")
    TBL.write_commit(rows(spark, [row("a", D1), row("a", D1)]), table, "c1")
    TBL.write_commit(rows(spark, [row("b", D2)]), table, "c2")
    assert TBL.read_table(spark, table).count() == 3
    # A retry of c2 replaces only c2's rows.
    TBL.write_commit(rows(spark, [row("b", D2), row("c", D2)]), table, "c2")
    got = sorted(r["job_id"] for r in TBL.read_table(spark, table).collect())
    assert got == ["a", "a", "b", "c"]
    # A new commit of the same rows adds them again.
    TBL.write_commit(rows(spark, [row("b", D2)]), table, "c3")
    assert TBL.read_table(spark, table).count() == 5
    day_dirs = sorted(d.rsplit("/", 1)[-1] for d in fs.list_dirs(spark, table))
    assert day_dirs == ["ingest_date=2025-03-01", "ingest_date=2025-03-02"]


def test_layout_check_refuses_other_schema(spark, tmp_path):
    table = str(tmp_path / "t")
    spark.createDataFrame([(1, "x")], "job_id int, other string").write.parquet(table)
    report = {r["column_name"]: r for r in TBL.schema_report(spark, table).collect()}
    assert report["job_id"]["found_type"] == "int" and not report["job_id"]["matches"]
    assert report["QUANTITY"]["found_type"] is None
    with pytest.raises(TBL.TableLayoutError):
        TBL.write_commit(rows(spark, [row("a", D1)]), table, "c1")


def test_compaction_keeps_rows_and_commits(spark, tmp_path):
    table = str(tmp_path / "t")
    for i in range(6):
        TBL.write_commit(rows(spark, [row(f"j{i}", D1 if i % 2 else D2), row("dup", D1)]), table, f"c{i}")
    before = normalize(TBL.read_table(spark, table, with_commit=True).collect())
    stats = TBL.compact(spark, table)
    after = normalize(TBL.read_table(spark, table, with_commit=True).collect())
    assert after == before
    assert stats["folders"] == 9 and stats["days"] == 2
    assert {(r["commit_folders"], r["files"]) for r in TBL.layout_report(spark, table).collect()} == {(1, 1)}


def test_compacted_days_are_left_alone(spark, tmp_path):
    table = str(tmp_path / "t")
    for i in range(2):
        TBL.write_commit(rows(spark, [row(f"j{i}", D1), row(f"k{i}", D2)]), table, f"c{i}")
    TBL.compact(spark, table)
    TBL.write_commit(rows(spark, [row("late", D2)]), table, "c2")
    assert TBL.compact(spark, table)["days"] == 1
    assert TBL.compact(spark, table)["days"] == 0
    assert TBL.read_table(spark, table).count() == 5
    assert TBL.read_table(spark, table, days=[D2]).count() == 3


def test_a_commit_replayed_after_compaction_adds_nothing(spark, tmp_path):
    table = str(tmp_path / "t")
    for i in range(2):
        TBL.write_commit(rows(spark, [row(f"j{i}", D1)]), table, f"c{i}")
    TBL.compact(spark, table)
    TBL.write_commit(rows(spark, [row("j1", D1)]), table, "c1")
    assert TBL.read_table(spark, table).count() == 2


def test_backfill_rewrites_only_changed_partitions(spark, tmp_path):
    table = str(tmp_path / "t")
    TBL.write_commit(rows(spark, [row("a", D1), row("b", D1, elev=7.5)]), table, "c1")
    TBL.write_commit(rows(spark, [row("c", D2, lat=None)]), table, "c2")
    # A made-up grid: one positive cell under the rows, one negative cell elsewhere.
    grid = spark.createDataFrame(
        [(1, -266, 1532, 12.3), (2, 0, 0, -3.0)], GRID_SCHEMA
    )
    stats = MAINT.backfill_elevation(spark, table, grid)
    assert stats["partitions"] == 1
    got = {r["job_id"]: r["ELEVATION"] for r in TBL.read_table(spark, table).collect()}
    assert got == {"a": 12.3, "b": 7.5, "c": 0.0}


def test_readers_see_the_same_rows_throughout(spark, tmp_path, monkeypatch):
    """Reads between all steps of a compaction and a backfill, with a commit that arrives meanwhile."""
    table = str(tmp_path / "t")
    for i in range(4):
        TBL.write_commit(rows(spark, [row(f"j{i}", D1 if i % 2 else D2)]), table, f"c{i}")
    jobs = lambda: sorted(r["job_id"] for r in TBL.read_table(spark, table).collect())
    held, write, seen = TBL.read_table(spark, table), TBL.write_partitions, []

    def watched(df, path):
        write(df, path)
        seen.append(jobs())  # the new folders are there, the switch is not
        if len(seen) == 1:
            write(rows(spark, [row("late", D1)]).withColumn("commit_id", F.lit("late")), path)

    monkeypatch.setattr(TBL, "write_partitions", watched)
    TBL.compact(spark, table)
    assert jobs() == ["j0", "j1", "j2", "j3", "late"]
    grid = spark.createDataFrame([(1, -266, 1532, 12.3)], GRID_SCHEMA)  # a made-up cell under all rows
    MAINT.backfill_elevation(spark, table, grid)
    assert seen == [["j0", "j1", "j2", "j3"], ["j0", "j1", "j2", "j3", "late"]]
    assert jobs() == seen[1] and {r["ELEVATION"] for r in TBL.read_table(spark, table).collect()} == {12.3}
    assert sorted(r["job_id"] for r in held.collect()) == seen[0]  # a reader that began before both


def test_a_rewrite_lost_before_its_switch_changes_nothing(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "t")
    for i in range(4):
        TBL.write_commit(rows(spark, [row(f"j{i}", D1 if i % 2 else D2)]), table, f"c{i}")
    before = normalize(TBL.read_table(spark, table, with_commit=True).collect())
    write = TBL.write_partitions

    def lost(df, path):
        write(df, path)
        raise RuntimeError("made-up loss of the driver")

    monkeypatch.setattr(TBL, "write_partitions", lost)
    with pytest.raises(RuntimeError):
        TBL.compact(spark, table)
    monkeypatch.undo()
    assert normalize(TBL.read_table(spark, table, with_commit=True).collect()) == before
    assert TBL.compact(spark, table)["folders"] == 4
    assert normalize(TBL.read_table(spark, table, with_commit=True).collect()) == before


def test_layout_report(spark, tmp_path):
    table = str(tmp_path / "t")
    TBL.write_commit(rows(spark, [row("a", D1)]), table, "c1")
    TBL.write_commit(rows(spark, [row("b", D1), row("c", D2)]), table, "c2")
    got = {r["ingest_date"]: (r["commit_folders"], r["files"]) for r in TBL.layout_report(spark, table).collect()}
    assert got == {D1: (2, 2), D2: (1, 1)}


def test_catalog_table_sees_every_commit(spark, tmp_path):
    table = str(tmp_path / "t")
    name = "loc_events_catalog_test"
    try:
        TBL.write_commit(rows(spark, [row("a", D1)]), table, "c1", catalog_name=name)
        TBL.write_commit(rows(spark, [row("b", D1), row("c", D2)]), table, "c2", catalog_name=name)
        assert spark.table(name).count() == 3
        TBL.compact(spark, table)
        assert spark.table(name).count() == 3  # the catalog still names the folders that were replaced
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_read_named_days_only(spark, tmp_path):
    table = str(tmp_path / "t")
    TBL.write_commit(rows(spark, [row("a", D1), row("b", D2)]), table, "c1")
    assert [r["job_id"] for r in TBL.read_table(spark, table, days=[D2]).collect()] == ["b"]
    assert TBL.read_table(spark, table, days=[D1, D2]).count() == 2
    assert TBL.read_table(spark, table, days=[dt.date(2030, 1, 1)]).count() == 0


def test_imported_rows_fill_one_folder_a_day_and_keep_their_commits(spark, tmp_path):
    table = str(tmp_path / "t")
    TBL.write_commit(rows(spark, [row("old", D1)]), table, "c0")
    history = [(*row(f"j{i % 7}", D1 if i % 2 else D2), f"c{i % 40}") for i in range(90)]
    history = spark.createDataFrame(history, TABLE_SCHEMA).repartition(3)
    wanted = normalize([(*row("old", D1), "c0"), *history.collect()])
    for _ in range(2):  # the second time replaces the first
        TBL.import_rows(history, table, "history")
        assert normalize(TBL.read_table(spark, table, with_commit=True).collect()) == wanted
    folders = {r["ingest_date"]: (r["commit_folders"], r["files"]) for r in TBL.layout_report(spark, table).collect()}
    assert folders == {D1: (2, 2), D2: (1, 1)}


def test_folders_are_counted_without_opening_files(spark, tmp_path):
    folder = tmp_path / "ingest_date=2025-03-01" / "commit_id=007"
    folder.mkdir(parents=True)
    (folder / "part-0.parquet").write_bytes(b"made up for this test: not a Parquet file")
    [found] = TBL.stored_files(spark, str(tmp_path)).collect()
    assert (str(found["ingest_date"]), found["commit_id"], found["length"]) == ("2025-03-01", "007", 41)


def test_compaction_leaves_a_commit_that_arrives_meanwhile(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    TBL.write_commit(rows(spark, [row("a", D1)]), path, "one")
    TBL.write_commit(rows(spark, [row("b", D1)]), path, "two")
    read_stored = TBL.read_stored

    def read_late(*args):
        TBL.write_commit(rows(spark, [row("late", D1)]), path, "three")
        return read_stored(*args)

    monkeypatch.setattr(TBL, "read_stored", read_late)
    assert TBL.compact(spark, path)["folders"] == 2
    monkeypatch.undo()
    found = TBL.read_table(spark, path, with_commit=True).select("job_id", "commit_id").collect()
    assert sorted(map(tuple, found)) == [("a", "one"), ("b", "two"), ("late", "three")]


def test_ingest_day_and_commit_are_read_from_folder_names(spark, tmp_path):
    table = str(tmp_path / "t")
    names = ["a b", "a+b", "50%", "%41", "x:y/z=1", "é{[]}"]
    stored = [(*row(n, day), n) for n in names for day in (D1, None)]
    TBL.write_rows_with_commits(spark.createDataFrame(stored, TABLE_SCHEMA), table)
    expected = {(day, n, n) for n in names for day in (D1, None)}
    for crowded in (False, True):
        read = TBL.read_stored(spark, table, None, crowded).select("ingest_date", "job_id", "commit_id").collect()
        assert len(read) == len(expected) and {tuple(r) for r in read} == expected
    counts = {r["ingest_date"]: r["commit_folders"] for r in TBL.layout_report(spark, table).collect()}
    assert counts == {D1: len(names), None: len(names)}


def test_layout_report_does_not_search_folders_for_partition_columns(spark, tmp_path):
    table = tmp_path / "t"
    for i in range(600):
        folder = table / "ingest_date=2025-03-01" / f"commit_id=c{i}"
        folder.mkdir(parents=True)
        (folder / "part-0.parquet").write_bytes(b"not read")
    # The time of Spark's own search grows with the square of the number of folders; without it the relation has no such columns.
    files = TBL.stored_files(spark, str(table))
    relations = files._jdf.queryExecution().optimizedPlan().collectLeaves()
    assert relations.head().relation().partitionSchema().isEmpty()
    # Files are not opened, so a few tasks take them all.
    assert files.rdd.getNumPartitions() <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    [day] = TBL.layout_report(spark, str(table)).collect()
    assert (day["commit_folders"], day["files"], day["bytes"]) == (600, 600, 4_800)
