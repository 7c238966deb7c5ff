"""Merging loads, recovering quoted records, and shared drop points, against plain Python."""

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import pytest

from dropstream.operators.drop_points import clients_sharing_drop_points
from dropstream.schema import DAY_ROW_SCHEMA, MESSAGE_SCHEMA, TABLE_SCHEMA
from dropstream.sinks import merge
from dropstream.sinks import table as TBL


def row(job, day=1, commit="c1", elevation=0.0, quantity=5, lat=1.5):
    """A made-up stored row."""
    return (job, dt.date(2025, 1, 1), "1 ", "N", quantity, "9", lat, 2.5, elevation, dt.date(2025, 2, day), commit)


def held(spark, table):
    return Counter(tuple(r) for r in TBL.read_table(spark, table, with_commit=True).collect())


def test_a_load_adds_only_what_is_missing(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "t")
    stored = [row("a"), row("a"), row("b", quantity=None), row("c", lat=None, elevation=3.0)]
    TBL.write_rows_with_commits(spark.createDataFrame(stored, TABLE_SCHEMA), table)
    load = [row("a", 3, "n1", 9.0), row("b", 3, "n1", quantity=None), row("b", 3, "n1", quantity=6), row("c", 3, "n1", lat=None)]
    load += [row("d", 4, "n1", 1.0), row("d", 3, "n3", 2.0), row("d", 3, "n2", 8.0), row("d", 3, "n2", 7.0), row("e ", 2, "n9"), row("e", 2, "n9")]
    load = spark.createDataFrame(load, TABLE_SCHEMA).repartition(3)
    wanted = Counter([*stored, row("b", 3, "n1", quantity=6), row("d", 3, "n2", 7.0), row("e ", 2, "n9"), row("e", 2, "n9")])

    write = TBL.write_commit
    monkeypatch.setattr(TBL, "write_commit", lambda *a, **k: (write(*a, **k), 1 / 0))  # made-up loss right after the write
    with pytest.raises(ZeroDivisionError):
        merge.merge_rows(spark, table, load, "night")
    monkeypatch.undo()
    for name in ("night", "night", "again"):
        merge.merge_rows(spark, table, load, name)
        assert held(spark, table) == wanted
    TBL.compact(spark, table)
    merge.merge_rows(spark, table, load, "night")
    assert held(spark, table) == wanted


def test_an_empty_load_and_an_empty_table(spark, tmp_path):
    table = str(tmp_path / "t")
    TBL.create_table(spark, table)
    merge.merge_rows(spark, table, spark.createDataFrame([], TABLE_SCHEMA), "nothing")
    assert not held(spark, table)
    merge.merge_rows(spark, table, spark.createDataFrame([row("a"), row("a")], TABLE_SCHEMA), "first")
    assert held(spark, table) == Counter([row("a")])


def split_outside_quotes(text):
    fields, inside = [""], False
    for c in text.rstrip(","):
        inside ^= c == '"'
        if c == "," and not inside:
            fields.append("")
        elif c != '"':
            fields[-1] += c
    return fields


def test_quoted_commas_stay_in_their_field(spark, tmp_path):
    pick, t = random.Random(4), dt.datetime(2025, 3, 1, 1)
    good = '"7","20250301","A","77 ","Made, Up","X","W","R","F",+00000005.,"9",-26.55,153.25,"1 Invented St"'
    texts = [good, good.replace("Made, Up", "Made Up"), good.replace('"Made, Up"', '"Ma""de", Up"'), "no comma", None, '"a,b",c', good + ",,,"]
    texts += ["".join(pick.choice(['"', ",", "1", "20250301", '"7",']) for _ in range(30)) for _ in range(60)]
    # Made-up messages; the first is received twice.
    messages = [(str(i), t, t, "k", None if x is None else x.encode()) for i, x in enumerate(texts)]
    messages = spark.createDataFrame([messages[0], *messages], MESSAGE_SCHEMA)
    found = merge.P.classify_messages(messages, quoted=True).filter("text like '%,%'").collect()
    for r in found:
        fields = split_outside_quotes(r["text"])
        assert r["token_count"] == len(fields) and r["job_id"] == fields[0]
        assert r["longitude"] == (fields[12] if len(fields) > 12 else None)

    table = str(tmp_path / "t")
    for name in ("first", "first", "second"):
        merge.replay_rejected(spark, messages, table, name)
        rows = TBL.read_table(spark, table, with_message=True).collect()
        assert sorted(r["message_id"] for r in rows) == ["0", "0", "6"]
        assert {r["CONTACT_NAME"] for r in rows} == {"Made, Up"}


@pytest.mark.parametrize("at_once", [1000, 3])
def test_shared_points_equal_comparing_all_clients(spark, at_once):
    pick = random.Random(6)
    served = [(f"c{pick.randint(0, 25)} ", float(pick.randint(1, 12)), 2.0) for _ in range(120)]
    served += [(f"c{i}", 50.0, 50.0) for i in range(26)]  # a made-up point that all clients share
    served += [(" ", 1.0, 2.0), ("x", None, 2.0), ("x", 0.0, 0.0), ("alone", 70.0, 7.0)]
    day = dt.date(2025, 3, 1)
    rows = [("j", day, c, "n", 1, "k", lat, lon, 0.0, day) for c, lat, lon in served]
    points = defaultdict(set)
    for client, lat, lon in served:
        if client.strip() and lat:
            points[client.strip()].add((lat, lon))
    wanted = {
        (a, b, len(points[a] & points[b]), len(points[a] & points[b]) / len(points[a] | points[b]))
        for a, b in itertools.combinations(sorted(points), 2) if points[a] & points[b]
    }
    found = clients_sharing_drop_points(spark.createDataFrame(rows, DAY_ROW_SCHEMA), at_once).collect()
    assert len(found) == len(wanted) and {tuple(r) for r in found} == wanted
