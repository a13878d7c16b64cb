import json

import pytest
from pyspark.sql import functions as F

from shopflow.operators import reshape as RS
from shopflow.sources import sinks as SK


def test_jsonl_files_hold_at_most_1000_lines(spark, tmp_dir):
    rows = [(i, "Điện thoại" if i % 2 else None) for i in range(2500)]
    df = spark.createDataFrame(rows, "n int, name string").coalesce(1)
    SK.write_jsonl(df, f"{tmp_dir}/out")
    counts = sorted(r.records for r in SK.file_line_counts(spark, f"{tmp_dir}/out").collect())
    assert counts == [500, 1000, 1000]
    text = spark.read.text(f"{tmp_dir}/out").collect()
    assert any("Điện thoại" in r.value for r in text)
    assert any(json.loads(r.value)["name"] is None for r in text)
    back = spark.read.schema("n int, name string").json(f"{tmp_dir}/out")
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_batch_snapshot_replaces_only_its_batch(spark, tmp_dir):
    schema = "source string, ingest_id string, v int"
    a = spark.createDataFrame([("alpha", "20260101", 1)], schema)
    b = spark.createDataFrame([("alpha", "20260102", 2), ("alpha", "20260102", 3)], schema)
    SK.write_batch_snapshot(a, tmp_dir)
    SK.write_batch_snapshot(b, tmp_dir)
    SK.write_batch_snapshot(b, tmp_dir)
    assert not SK.write_batch_snapshot(spark.createDataFrame([], schema), tmp_dir)
    back = SK.read_batch_snapshot(spark, tmp_dir, a.schema, "alpha", "20260102")
    assert sorted(r.v for r in back.collect()) == [2, 3]
    assert SK.read_batch_snapshot(spark, tmp_dir, a.schema, "alpha", "20260101").count() == 1


def test_create_table_if_absent(spark, tmp_dir):
    schema = spark.createDataFrame([], "a string not null, b int").schema
    path = f"{tmp_dir}/t"
    assert SK.create_table_if_absent(spark, schema, path)
    assert all(f.nullable for f in spark.read.parquet(path).schema.fields)
    spark.createDataFrame([("x", 1)], "a string, b int").write.mode("append").parquet(path)
    assert not SK.create_table_if_absent(spark, schema, path)
    assert spark.read.parquet(path).count() == 1


def test_flatten_collision_rules(spark):
    df = spark.createDataFrame(
        [("d", ("x", "img", "rv"), ("v",))],
        "description string, review struct<author:string, image:string, description:string>, "
        "ram struct<ram:string>")
    over = RS.flatten_structs(df).first().asDict()
    assert over == {"description": "rv", "ram": "v", "author": "x", "image": "img"}
    pre = RS.flatten_structs(df, "prefix").first().asDict()
    assert pre["description"] == "d" and pre["review_description"] == "rv"
    with pytest.raises(ValueError):
        RS.flatten_structs(df, "nope")


def test_drop_null_columns(spark):
    df = spark.createDataFrame([(1, None, "", float("nan")), (2, None, None, None)],
                               "a int, b string, c string, d double")
    assert RS.drop_null_columns(df).columns == ["a", "c", "d"]
    empty = spark.createDataFrame([], "a int, b string")
    assert RS.drop_null_columns(empty, keep=("a",)).columns == ["a"]


def test_category_column_sets_and_label_columns(spark):
    rows = [("phone", "p1", None, {"g1": {"ram": "8", "description": "1"}, "g2": {"ram": None}}),
            ("phone", "p2", "d", {"g2": {"ram": "16"}}),
            ("tv", "t1", None, {})]
    df = spark.createDataFrame(rows, "category string, product_id string, description string, "
                                     "specs map<string,map<string,string>>")
    sets = {(r.category, r.column_name) for r in RS.category_column_sets(df).collect()}
    assert ("phone", "ram") in sets and ("phone", "g1_description") in sets and ("phone", "description") in sets
    assert ("tv", "description") not in sets and ("tv", "product_id") in sets
    wide = {r.product_id: r for r in RS.specs_to_columns(df, ["category", "product_id"]).collect()}
    assert wide["p1"].ram == "8" and wide["p2"].ram == "16"


def test_scan_table_and_csv_sink(spark, tmp_dir):
    from shopflow.sources.tables import scan_table

    people = spark.createDataFrame([("An", 30), ("Bình", None)], "name string, age bigint")
    SK.write_csv_overwrite(people, f"{tmp_dir}/csv")
    SK.write_csv_overwrite(people, f"{tmp_dir}/csv")
    back = scan_table(spark, f"{tmp_dir}/csv", "csv", "name string, age bigint")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, people.collect()), key=repr)
    people.write.parquet(f"{tmp_dir}/pq")
    assert scan_table(spark, f"{tmp_dir}/pq").count() == 2


def test_scan_json_batch_has_the_declared_schema(spark):
    from shopflow.sources import landing

    # Landed lines below are made up for the test.
    lines = spark.createDataFrame([("alpha", "1", '{"product_id": "p", "price": "12", "g": {"a": 1}}'),
                                   ("alpha", "1", "[]")], "source string, ingest_id string, line string")
    out = landing.scan_json_batch(lines)
    want = spark.createDataFrame([], landing.RAW_SCHEMA_DDL).schema
    assert [(f.name, f.dataType) for f in out.schema.fields] == [(f.name, f.dataType) for f in want.fields]
    row = out.first()
    assert row.price == 12.0 and row.specs == {"g": {"a": "1"}} and row.brand is None
