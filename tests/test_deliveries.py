"""Merging deliveries, taking in damaged files, and monitoring by hand-made rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from reelframe import schema as S
from reelframe.operators import monitor
from reelframe.plans.deliveries import merge_delivery
from reelframe.sources import csv
from reelframe.sources.tables import read_raw_catalog


def test_current_catalog_does_not_depend_on_the_deliveries(spark, tables, scratch):
    raw = read_raw_catalog(spark, tables).filter("row_id % 7 = 0").checkpoint()
    whole = merge_delivery(spark, raw, f"{scratch}/whole")
    # In two parts that overlap, then all of it again.
    middle = raw.agg(F.expr("percentile_approx(row_id, 0.5)")).first()[0]
    for part in (raw.filter(F.col(S.ID) < middle), raw.filter(F.col(S.ID) >= middle - 200), raw):
        parts = merge_delivery(spark, part, f"{scratch}/parts")
    assert whole.exceptAll(parts).count() == parts.exceptAll(whole).count() == 0
    assert whole.agg(F.sum("n_lines")).first()[0] == raw.filter("trim(show_id) <> ''").count()


def test_a_newer_line_replaces_the_whole_row(spark, scratch):
    def line(row_id, show_id, title, country, added):
        return (row_id, show_id, "Movie", title, None, None, country, added, 2000, "R", "90 min", "A", None)

    first = [line(1, "s1", "old", "France", "May 5, 2021"), line(2, " ", "no show", None, None), line(3, "s2", "kept", None, None)]
    merge_delivery(spark, spark.createDataFrame(first, S.RAW_SCHEMA), scratch)
    later = [line(9, " s1", "new", None, "May 5, 2019"), line(5, "s1", "between", "Spain", None)]
    rows = {r.show_id: r for r in merge_delivery(spark, spark.createDataFrame(later, S.RAW_SCHEMA), scratch).collect()}
    assert set(rows) == {"s1", "s2"} and rows["s2"].n_lines == 1
    one = rows["s1"]
    assert (one.row_id, one.title, one.country, one.date_added) == (9, "new", S.UNKNOWN, dt.date(2019, 5, 5))
    assert (one.first_row_id, one.n_lines) == (1, 3)


def test_records_are_split_and_judged(spark, scratch):
    """A file in many parts, with line breaks, commas and quotes inside fields
    and records damaged for the test."""
    chosen = random.Random(1)
    text = lambda: "".join(chosen.choices(['""', ",", "\n", "a", " b", "\t", ",\n"], k=chosen.randrange(12)))
    rest, records, expected = ',"x"' * 9, ['"row_id",' + "h" * 5], {}
    for i in range(3000):
        title, kind = text(), chosen.randrange(6)
        year, tail = ('"n.d."' if kind == 1 else '"2001"' if kind > 2 else ""), ("" if kind != 2 else ",extra")
        records.append(f'"{i}","{title}",{year}{rest}{tail}')
        expected[i] = {1: "bad_number", 2: "field_count"}.get(kind)
    with open(f"{scratch}/delivery.csv", "w", newline="") as file:
        file.write("\n".join(records) + "\n")
    schema = S.T.StructType([S.T.StructField("row_id", S.T.LongType()), S.T.StructField("title", S.T.StringType()),
                             S.T.StructField("year", S.T.IntegerType()), *(S.T.StructField(f"c{i}", S.T.StringType()) for i in range(9))])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        split = csv.split_records(spark, f"{scratch}/delivery.csv")
        assert {r.record: r.text for r in split.collect()} == dict(enumerate(records))
        accepted, quarantined = csv.intake(split, schema)
        accepted, quarantined = accepted.collect(), quarantined.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {r.row_id: r.reason for r in quarantined} == {i: why for i, why in expected.items() if why}
    assert all(r.text == records[r.row_id + 1] for r in quarantined)
    assert sorted(r.row_id for r in accepted) == [i for i, why in expected.items() if not why]


def test_late_lines_across_blocks(spark):
    """Small blocks give what one global order gives."""
    chosen = random.Random(2)
    days = [dt.date(2020, 1, 1) + dt.timedelta(i // 3 - (400 if chosen.random() < 0.1 else 0)) for i in range(900)]
    raw = spark.createDataFrame([(i * 5, d.isoformat() if i % 11 else None) for i, d in enumerate(days)], "row_id long, date_added string")
    dated = [(i * 5, d) for i, d in enumerate(days) if i % 11]
    expected = set()
    for i, (row, day) in enumerate(dated[1:], 1):
        before = sorted(d for _, d in dated[max(0, i - 20):i])
        middle = before[(len(before) - 1) // 2]
        if (middle - day).days >= 180:
            expected.add((row, day, middle, (middle - day).days))
    for block in (25, 100, 10_000):
        got = monitor.late_arrivals(raw.repartition(7), before=20, block=block).collect()
        assert {tuple(r) for r in got} == expected and len(got) == len(expected) > 50


def test_calibration_bands_and_drift_laws(spark):
    rows = [("m", p, "Movie") for p in (0.0, 0.1, 0.3, 0.6, 0.7, 0.9, 1.0, 0.29999999999999993, None, float("nan"), 1.5, -0.1)]
    found = monitor.calibration_report(spark.createDataFrame(rows, "model string, p_movie double, label string")).collect()
    assert {r.band: r.n for r in found} == {1: 1, 2: 1, 3: 1, 4: 1, 7: 1, 8: 1, 10: 2}
    a = spark.createDataFrame([("x", 1), ("y", 2), (None, None)], "rating string, release_year int")
    b = spark.createDataFrame([("z", 3.0)], "rating string, release_year double")
    drift = lambda asked, known: {r.feature: tuple(r)[1:] for r in monitor.request_drift(asked, known, ["rating", "release_year"]).collect()}
    assert drift(a, a) == {"rating": (1, 0, 0.0), "release_year": (1, 0, 0.0)}
    assert drift(a, b) == {"rating": (1, 2, 1.0), "release_year": (1, 2, 1.0)}
    assert drift(a.unionByName(a), b) == {"rating": (2, 4, 1.0), "release_year": (2, 4, 1.0)}
    assert drift(a.limit(0), b) == {"rating": (0, 0, None), "release_year": (0, 0, None)}
