"""Replicas brought up to date by sending only the rows that differ."""

import glob
import os

from haulage.sources import replica

SCHEMA = "id bigint, name string, size int"


def test_only_differing_rows_are_sent_and_only_their_parts_rewritten(spark, tmp_path):
    old = {n: (n, f"n{n}", n % 3 or None) for n in range(-20, 80)}
    new = dict(old)
    new.update({5: (5, None, 2), 7: (7, "n7", None), 33: (33, "other", 1), 95: (95, "added", 1), 200: (200, None, None)})
    for gone in (6, *range(60, 70)):  # 60 to 69 fill a part of their own
        del new[gone]
    source = spark.createDataFrame(list(new.values()), SCHEMA)
    path = f"{tmp_path}/copies/things.parquet"
    replica.store_replica(spark.createDataFrame([*old.values(), (None, "no key", 1)], SCHEMA), "id", path, 10)
    files = lambda: {os.path.basename(part): set(os.listdir(part)) for part in glob.glob(f"{path}/{replica.PART}=*")}
    before = files()

    def sync(name):
        report = replica.sync_tables({"things": source}, {"things": "id"}, f"{tmp_path}/copies", f"{tmp_path}/{name}", 10, 3)
        return {r.id: (r.action, r.changed_columns) for r in report.collect()}

    want = {n: ("delete", None) for n in (6, *range(60, 70))} | {95: ("insert", None), 200: ("insert", None)}
    want |= {5: ("update", ["name"]), 7: ("update", ["size"]), 33: ("update", ["name", "size"])}
    assert sync("first") == want
    stored = replica.read_replica(spark, path, source.schema, "id")
    assert sorted(map(tuple, stored.collect())) == sorted(new.values())
    after = files()
    assert {part for part in after if after[part] != before.get(part)} == {f"{replica.PART}={n}" for n in (0, 30, 60, 90, 200)}
    assert sync("second") == {} and files() == after


def test_repeated_rows_and_empty_tables(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a", 1), (1, "a", 1), (2, "b", None)], SCHEMA)
    none = rows.limit(0)
    path = f"{tmp_path}/things.parquet"
    replica.store_replica(none, "id", path)
    for n, (source, want) in enumerate([(none, {}), (rows, {1: "insert", 2: "insert"}), (rows, {}), (none, {1: "delete", 2: "delete"}), (none, {})]):
        report = replica.sync_tables({"things": source}, {"things": "id"}, str(tmp_path), f"{tmp_path}/sent{n}")
        assert {r.id: r.action for r in report.collect()} == want


def test_rows_do_not_move_to_meet_the_blocks_that_differ(spark):
    rows = spark.createDataFrame([(1, "a", 1), (2, "b", None)], SCHEMA)
    changes = replica.differing_rows(rows, rows.where("id = 1"), "id", 1)
    joins = [line for line in changes._jdf.queryExecution().executedPlan().toString().splitlines() if "LeftSemi" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)
    assert [(r.id, r.action) for r in changes.collect()] == [(2, "insert")]
