import random
import uuid

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopflow.operators import merge as M

SCHEMA = "product_id string, price double, tags array<string>, name string, created_at string"
BATCH_SCHEMA = "product_id string, price double, tags array<string>, name string"


def _model(target, batches, insert_value):
    """Sequential keep-old-on-NULL upserts in plain Python: the reference model."""
    table = {r[0]: list(r) for r in target if r[0] is not None}
    null_keys = [list(r) for r in target if r[0] is None]
    for batch in batches:
        for r in batch:
            key = r[0]
            if key is None:
                continue
            if key in table:
                row = table[key]
                for i in (1, 2, 3):
                    if r[i] is not None:
                        row[i] = r[i]
            else:
                table[key] = [key, r[1], r[2], r[3], insert_value]
    return sorted([tuple(x) for x in table.values()] + [tuple(x) for x in null_keys], key=repr)


def _rows(df):
    return sorted([(r.product_id, r.price, None if r.tags is None else list(r.tags), r.name, r.created_at)
                   for r in df.collect()], key=repr)


def _random_batches(seed, n_batches=4, keys=8):
    rnd = random.Random(seed)

    def pick(opts):
        return rnd.choice(opts)

    target = [(f"k{i}", pick([None, 10.0, 0.0]), pick([None, [], ["a"]]), pick([None, "", "old"]),
               pick([None, "2025-01-01 00:00:00"])) for i in range(keys // 2)]
    target.append((None, 1.0, None, "null key row", None))
    batches = []
    for _ in range(n_batches):
        seen = set()
        rows = []
        for _ in range(keys):
            k = f"k{rnd.randrange(keys)}"
            if k in seen:
                continue
            seen.add(k)
            rows.append((k, pick([None, 8.0, -1.0]), pick([None, [], ["b", None]]), pick([None, "", "new"])))
        batches.append(rows)
    return target, batches


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_apply_batches_equals_sequential_upserts(spark, seed):
    target, batches = _random_batches(seed)
    t = spark.createDataFrame(target, SCHEMA)
    rows = [r + (i,) for i, b in enumerate(batches) for r in b]
    b = spark.createDataFrame(rows, BATCH_SCHEMA + ", seq int")
    got = M.apply_batches(t, b, "product_id", "seq", {"created_at": F.lit("AS_OF")})
    assert _rows(got) == _model(target, batches, "AS_OF")


@pytest.mark.parametrize("strategy", ["broadcast", "shuffle", "auto"])
def test_upsert_strategies_agree_with_model(spark, strategy):
    target, batches = _random_batches(7, n_batches=1)
    t = spark.createDataFrame(target, SCHEMA)
    s = spark.createDataFrame(batches[0], BATCH_SCHEMA)
    got = M.upsert_coalesce(t, s, "product_id", {"created_at": None}, strategy=strategy)
    assert _rows(got) == _model(target, batches, None)


@pytest.mark.parametrize("seed", [4, 5])
def test_tracked_merge_is_order_free_and_idempotent(spark, seed):
    target, batches = _random_batches(seed, n_batches=5)
    t = spark.createDataFrame(target, SCHEMA)
    want = _model(target, batches, "AS_OF")
    frames = [spark.createDataFrame([r + (i,) for r in b], BATCH_SCHEMA + ", seq int") for i, b in enumerate(batches)]
    state = t
    order = list(range(len(frames)))
    random.Random(seed).shuffle(order)
    for i in order + [order[0]]:  # arrival out of order, then one replay
        state = M.apply_batches_tracked(state, frames[i], "product_id", "seq", {"created_at": F.lit("AS_OF")})
        state = spark.createDataFrame(state.collect(), state.schema)
    assert _rows(state.drop(M.ORDER_COL)) == want


def test_fixture_merge_cases(spark):
    target = spark.createDataFrame([
        ("changed", 10.0, ["A"], "x", "day1"), ("src_null", 10.0, ["A"], "x", "day1"),
        ("src_empty", 10.0, ["A"], "x", None), ("only_target", 10.0, None, "x", "day1")], SCHEMA)
    source = spark.createDataFrame([
        ("changed", 8.0, ["B"], "y"), ("src_null", None, None, None), ("src_empty", 8.0, [], ""),
        ("only_source", 8.0, None, "z")], BATCH_SCHEMA)
    got = {r.product_id: r for r in M.upsert_coalesce(target, source, insert_only={"created_at": F.lit("day2")},
                                                      strategy="broadcast").collect()}
    assert got["changed"].price == 8.0 and got["changed"].created_at == "day1"
    assert got["src_null"].price == 10.0 and got["src_null"].tags == ["A"]
    assert got["src_empty"].tags == [] and got["src_empty"].name == "" and got["src_empty"].created_at is None
    assert got["only_target"].price == 10.0
    assert got["only_source"].created_at == "day2"


def test_upsert_mapped_overwrites_with_null(spark):
    target = spark.createDataFrame([("a", 10.0, "x", "id-a"), ("b", 5.0, "y", None)],
                                   "product_id string, price double, name string, uuid string")
    source = spark.createDataFrame([("a", None, "x2"), ("c", 3.0, "z")], "product_id string, price double, name string")
    mapping = {"product_id": "src.product_id", "price": "src.price", "name": "src.name"}
    got = {r.product_id: r for r in M.upsert_mapped(target, source, mapping).collect()}
    assert got["a"].price is None and got["a"].name == "x2" and got["a"].uuid == "id-a"
    assert got["b"].price == 5.0
    assert got["c"].uuid is None and got["c"].price == 3.0


def test_latest_per_key_is_deterministic(spark):
    rows = [("p", "2026-01-01 10:00:00", "b"), ("p", "2026-01-01 10:00:00", "a"), ("p", "2026-01-01 09:00:00", "z"),
            ("q", None, "n")]
    df = spark.createDataFrame(rows, "product_id string, crawled_at string, line string")
    got = {r.product_id: r.line for r in M.latest_per_key(df, "product_id", ["crawled_at", "line"]).collect()}
    assert got == {"p": "b", "q": "n"}


def test_name_uuid_matches_rfc4122_version5(spark):
    pairs = [("alpha", "phone-1"), ("beta", "Điện-thoại"), ("alpha", "")]
    df = spark.createDataFrame(pairs, "source string, product_id string")
    got = [r.u for r in df.select(M.name_uuid(F.col("source"), F.col("product_id")).alias("u")).collect()]
    want = [str(uuid.uuid5(M.PRODUCT_ID_NAMESPACE, f"{s}\u001f{p}")) for s, p in pairs]
    assert got == want


def test_surrogate_backfill_keeps_existing(spark):
    df = spark.createDataFrame([("a", "alpha", "keep-me"), ("b", "alpha", None)],
                               "product_id string, source string, uuid string")
    got = {r.product_id: r.uuid for r in M.surrogate_id_backfill(df).collect()}
    assert got["a"] == "keep-me" and got["b"] == str(uuid.uuid5(M.PRODUCT_ID_NAMESPACE, "alpha\u001fb"))


def test_evolve_schema_rules(spark):
    target = spark.createDataFrame([("a", 1.0)], "product_id string, Price double")
    source = spark.createDataFrame([("a", 2.0, "x")], "product_id string, price double, extra string")
    evolved = M.evolve_schema(target, source)
    assert evolved.columns == ["product_id", "Price", "extra"]
    assert evolved.first().extra is None
    bad = spark.createDataFrame([("a", "text")], "product_id string, price string")
    with pytest.raises(TypeError):
        M.evolve_schema(target, bad)


def test_align_to_schema_pads_with_typed_nulls(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 1.0)], "product_id string, price double")
    target = spark.createDataFrame([], "price double, product_id string, created_at string").schema
    out = M.align_to_schema(df, target)
    assert out.columns == ["price", "product_id", "created_at"] and out.count() == 2
    assert out.schema["created_at"].dataType.simpleString() == "string"


keys = st.sampled_from(["a", "b", "c", None])
values = st.one_of(st.none(), st.sampled_from([0.0, 1.5, -2.0]))
names = st.one_of(st.none(), st.sampled_from(["", "x", "Điện"]))
tag_lists = st.one_of(st.none(), st.just([]), st.just(["t"]))
batch = st.lists(st.tuples(keys, values, tag_lists, names), max_size=5).map(
    lambda rows: list({r[0]: r for r in rows if r[0] is not None}.values()))


@settings(max_examples=6, deadline=None)
@given(st.lists(batch, min_size=1, max_size=3))
def test_apply_batches_matches_model_for_any_batches(spark, batches):
    target = [("a", 1.0, ["old"], "n", "c0"), (None, 2.0, None, "k", None)]
    t = spark.createDataFrame(target, SCHEMA)
    rows = [r + (i,) for i, b in enumerate(batches) for r in b]
    b = spark.createDataFrame(rows, BATCH_SCHEMA + ", seq int")
    got = M.apply_batches(t, b, "product_id", "seq", {"created_at": F.lit("NEW")})
    assert _rows(got) == _model(target, batches, "NEW")


NESTED = "k string, s struct<a:int,b:struct<x:string>>, l array<struct<p:int,q:int>>, m map<string,struct<p:int,q:int>>"


def nested_batch(spark):
    """Fields in another order, one of another case, and new ones at every depth."""
    return spark.sql("""
        SELECT 'n' AS k, named_struct('b', named_struct('new', 5, 'x', 'inner'), 'A', 1) AS s,
               array(named_struct('q', 2, 'p', 1, 'r', 3), NULL) AS l, map('key', named_struct('q', 2, 'p', 1)) AS m
        UNION ALL SELECT 'none', NULL, NULL, NULL""")


def test_nested_fields_are_aligned_by_name(spark):
    out = M.align_to_schema(nested_batch(spark), spark.createDataFrame([], NESTED).schema)
    assert [f.dataType.simpleString() for f in out.schema] == [
        f.dataType.simpleString() for f in spark.createDataFrame([], NESTED).schema]
    got = {r.k: r.asDict(recursive=True) for r in out.collect()}
    assert got["n"] == {"k": "n", "s": {"a": 1, "b": {"x": "inner"}}, "l": [{"p": 1, "q": 2}, None], "m": {"key": {"p": 1, "q": 2}}}
    assert got["none"] == {"k": "none", "s": None, "l": None, "m": None}


@pytest.mark.parametrize("strategy", ["broadcast", "shuffle"])
def test_merging_nested_batches_keeps_old_values_and_adds_fields(spark, strategy):
    table = spark.createDataFrame(
        [("old", (7, ("kept",)), [(8, 9)], {"key": (8, 9)}), ("none", (7, ("kept",)), None, None)], NESTED)
    out = M.upsert_coalesce(table, nested_batch(spark), "k", strategy=strategy)
    got = {r.k: r.asDict(recursive=True) for r in out.collect()}
    assert got["old"]["s"] == got["none"]["s"] == {"a": 7, "b": {"x": "kept", "new": None}}
    assert got["old"]["l"] == [{"p": 8, "q": 9, "r": None}] and got["old"]["m"] == {"key": {"p": 8, "q": 9}}
    assert got["n"]["s"] == {"a": 1, "b": {"x": "inner", "new": 5}} and got["n"]["l"] == [{"p": 1, "q": 2, "r": 3}, None]


@pytest.mark.parametrize("strategy", ["broadcast", "shuffle", "auto"])
def test_a_key_repeated_in_a_batch_is_an_error(spark, strategy):
    table = spark.createDataFrame([("a", 1)], "k string, v int")
    batch = spark.createDataFrame([("a", 2), ("a", 3)], "k string, v int")
    with pytest.raises(Exception, match="more than once"):
        M.upsert_coalesce(table, batch, "k", strategy=strategy).collect()
