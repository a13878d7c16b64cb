"""Keyed merges of batches into current-state tables, without a table format.

Upserts are expressed as joins and aggregations over DataFrames; each run
writes a new table version next to the one it reads.

Keep-old-on-NULL rule (``upsert_coalesce``): a batch value replaces the
table's value unless it is NULL; ``''`` and ``[]`` do replace; insert-only
columns (``created_at``) are written on insert and never updated. Applying
batches B1..Bn one after another therefore gives, per key and column, the last
non-NULL value in batch order, falling back to the table's value. That is what
``apply_batches`` computes in a single ``groupBy`` (one shuffle, map-side
partial aggregation, so a hot key is reduced before it is shuffled).

For one small batch, ``upsert_coalesce`` instead broadcasts the batch and
left-joins the table to it, so the large table is never shuffled; the size of
the batch is checked before it is broadcast.
"""

from __future__ import annotations

import uuid as _uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.session import checkpoint_dir

_SRC = "__src_"
_IN_T = "__in_target"
_IN_S = "__in_source"
_SEQ = "__seq"
_ROWS = "__batch_rows"
_REPEATED = "the batch holds a key more than once"

# Bounds under which a batch is broadcast to the table instead of shuffled.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 128 * 1024 * 1024


def latest_per_key(
    df: DataFrame,
    key: str | list[str] = "product_id",
    order: list[str] | None = None,
) -> DataFrame:
    """One row per key: the row greatest by ``order`` (lexicographic).

    ``groupBy`` + ``max_by`` of the whole row rather than a window: the
    aggregate is partial on the map side, so a key holding a third of all rows
    is reduced to one row per task before the shuffle. ``order`` should end in
    a column that makes the choice total (the line text, a page id).
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = order or ["crawled_at", "line"]
    others = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order])
    agg = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in others]), ordering).alias("_r"))
    return agg.select(*keys, *[F.col("_r")[c].alias(c) for c in others])


def non_blank_key(df: DataFrame, key: str = "product_id") -> DataFrame:
    """Rows whose key is neither NULL nor blank."""
    return df.where(F.col(key).isNotNull() & (F.regexp_replace(F.col(key), r"(?U)\s+", "") != ""))


def blank_key_rows(df: DataFrame, key: str = "product_id") -> DataFrame:
    """Rows whose key is NULL or blank: the quarantine of a batch."""
    return df.where(F.col(key).isNull() | (F.regexp_replace(F.col(key), r"(?U)\s+", "") == ""))


# ---------------------------------------------------------------- schemas


def _merge_type(name: str, target: T.DataType, source: T.DataType) -> T.DataType:
    if target == source:
        return target
    if isinstance(target, T.StructType) and isinstance(source, T.StructType):
        return merge_struct(target, source, path=name + ".")
    if isinstance(target, T.ArrayType) and isinstance(source, T.ArrayType):
        return T.ArrayType(_merge_type(name, target.elementType, source.elementType), True)
    if isinstance(target, T.MapType) and isinstance(source, T.MapType):
        if target.keyType != source.keyType:
            raise TypeError(f"column {name}: map key {source.keyType} does not fit {target.keyType}")
        return T.MapType(target.keyType, _merge_type(name, target.valueType, source.valueType), True)
    if isinstance(source, T.NullType):
        return target
    if isinstance(target, T.NullType):
        return source
    raise TypeError(
        f"column {name}: type {source.simpleString()} is incompatible with {target.simpleString()}"
    )


def merge_struct(target: T.StructType, source: T.StructType, path: str = "") -> T.StructType:
    """Target fields first, then the source's new fields in source order.

    Names match ignoring case, as Spark resolves them; nested structs merge;
    a same-named field of another, incompatible type raises ``TypeError``.
    """
    by_lower = {f.name.lower(): f for f in source.fields}
    fields = []
    for f in target.fields:
        s = by_lower.get(f.name.lower())
        dt = f.dataType if s is None else _merge_type(path + f.name, f.dataType, s.dataType)
        fields.append(T.StructField(f.name, dt, True))
    seen = {f.name.lower() for f in target.fields}
    for f in source.fields:
        if f.name.lower() not in seen:
            fields.append(T.StructField(f.name, f.dataType, True))
            seen.add(f.name.lower())
    return T.StructType(fields)


def align_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Exactly ``schema``'s columns in its order; missing ones NULL of its type.

    Nested fields are matched by name too, inside arrays and maps as well.
    """
    return df.select(*_aligned(df, schema))


def _fitted(value: Column, have: T.DataType, want: T.DataType) -> Column:
    """A value in another type, struct fields matched by name ignoring case.

    A cast alone would match struct fields by position.
    """
    if have.simpleString() == want.simpleString():
        return value.cast(want)
    if isinstance(have, T.StructType) and isinstance(want, T.StructType):
        known = {f.name.lower(): f for f in have.fields}
        fields = []
        for f in want.fields:
            old = known.get(f.name.lower())
            new = F.lit(None).cast(f.dataType) if old is None else _fitted(value.getField(old.name), old.dataType, f.dataType)
            fields.append(new.alias(f.name))
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(have, T.ArrayType) and isinstance(want, T.ArrayType):
        return F.transform(value, lambda x: _fitted(x, have.elementType, want.elementType))
    if isinstance(have, T.MapType) and isinstance(want, T.MapType) and have.keyType == want.keyType:
        return F.transform_values(value, lambda _, x: _fitted(x, have.valueType, want.valueType))
    return value.cast(want)


def _aligned(df: DataFrame, schema: T.StructType) -> list[Column]:
    have = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = have.get(f.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif df.schema[src].dataType == f.dataType:
            cols.append(F.col(src).alias(f.name))
        else:
            cols.append(_fitted(F.col(src), df.schema[src].dataType, f.dataType).alias(f.name))
    return cols


def evolve_schema(target: DataFrame, source: DataFrame) -> DataFrame:
    """The target with the source's new columns and new nested fields added as NULL."""
    return align_to_schema(target, merge_struct(target.schema, source.schema))


def schema_rows(schema: T.StructType) -> list[tuple[int, str, str, bool]]:
    """``(pos, name, simple type, nullable)`` per top-level column."""
    return [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(schema.fields)]


# ---------------------------------------------------------------- upserts


def _fits_broadcast(source: DataFrame, max_rows: int, max_bytes: int) -> bool:
    """True when the batch has at most ``max_rows`` rows and ``max_bytes`` of JSON."""
    if source.limit(max_rows + 1).count() > max_rows:
        return False
    size = source.select(F.sum(F.octet_length(F.to_json(F.struct(*source.columns)))).alias("b")).first()
    return (size["b"] or 0) <= max_bytes


def upsert_coalesce(
    target: DataFrame,
    source: DataFrame,
    key: str = "product_id",
    insert_only: Mapping[str, Column | None] | None = None,
    strategy: str = "auto",
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
    max_broadcast_bytes: int = BROADCAST_MAX_BYTES,
) -> DataFrame:
    """Merge one batch (one row per non-NULL key) into a keyed table.

    Batch rows without a key are left out, and the result is the same by any strategy:
    a key repeated in the batch is an error, since no row of it is the right one.
    Insert new keys; for matched keys take each batch value unless it is NULL;
    keep target-only keys. ``insert_only`` maps columns written only on insert
    to their insert value (NULL when None); existing rows keep theirs.
    ``strategy`` is ``broadcast``, ``shuffle`` or ``auto`` (broadcast when
    the batch passes the size check).
    """
    insert_only = dict(insert_only or {"created_at": None})
    source = source.where(F.col(key).isNotNull())
    target = evolve_schema(target, source)
    shared = {c.lower() for c in source.columns}
    source = align_to_schema(source, T.StructType([f for f in target.schema.fields if f.name.lower() in shared]))
    if strategy in ("auto", "broadcast"):
        # The batch feeds the size check and three plan branches; write it once
        # to the shared checkpoint folder instead of recomputing it each time.
        checkpoint_dir(source.sparkSession)
        source = source.checkpoint(eager=True)
    if strategy == "auto":
        strategy = "broadcast" if _fits_broadcast(source, max_broadcast_rows, max_broadcast_bytes) else "shuffle"
    if strategy == "shuffle":
        return apply_batches(target, source.withColumn("__batch", F.lit(1)), key, "__batch", insert_only, one_batch=True)
    if strategy != "broadcast":
        raise ValueError(f"unknown strategy {strategy}")
    repeated = source.groupBy(key).count().where("count > 1").first()
    if repeated is not None:
        raise ValueError(f"{_REPEATED}: {repeated[key]}")

    src_cols = set(source.columns)
    renamed = source.select(*[F.col(c).alias(_SRC + c) for c in source.columns], F.lit(True).alias(_IN_S))
    joined = target.join(F.broadcast(renamed), target[key] == renamed[_SRC + key], "left")
    in_s = F.coalesce(F.col(_IN_S), F.lit(False))

    def merged(c: str) -> Column:
        if c in insert_only:
            return F.col(c)
        if c in src_cols and c != key:
            return F.when(in_s, F.coalesce(F.col(_SRC + c), F.col(c))).otherwise(F.col(c))
        return F.col(c)

    kept = joined.select(*[merged(c).alias(c) for c in target.columns])
    matched = target.select(key).join(F.broadcast(source.select(key)), key, "left_semi")
    fresh = source.join(F.broadcast(matched), key, "left_anti")

    def inserted(c: str) -> Column:
        if c in insert_only:
            v = insert_only[c]
            return (F.lit(None) if v is None else v).cast(target.schema[c].dataType)
        if c in src_cols:
            return F.col(c).cast(target.schema[c].dataType)
        return F.lit(None).cast(target.schema[c].dataType)

    added = fresh.select(*[inserted(c).alias(c) for c in target.columns])
    return kept.unionByName(added)


def apply_batches(
    target: DataFrame,
    batches: DataFrame,
    key: str,
    seq: str,
    insert_only: Mapping[str, Column | None] | None = None,
    one_batch: bool = False,
) -> DataFrame:
    """Apply ordered batches to a table as successive keep-old-on-NULL upserts.

    ``batches`` holds one row per (key, batch) with an orderable ``seq``
    column; later batches win. Equivalent to upserting each batch in ``seq``
    order, in one aggregation: per key and column, the value of the greatest
    ``seq`` where it is not NULL, else the table's. Rows with a NULL key are
    ignored in the batches and kept as they are in the table. With ``one_batch``
    all rows belong to one batch, and running the plan fails on a repeated key.
    """
    insert_only = dict(insert_only or {"created_at": None})
    target = evolve_schema(target, batches.drop(seq))
    cols = target.columns
    seq_type = batches.schema[seq].dataType
    src = batches.where(F.col(key).isNotNull())
    b = src.select(
        *_aligned(src, target.schema),
        F.struct(F.lit(1).alias("b"), F.col(seq).alias("s")).alias(_SEQ),
        F.lit(False).alias(_IN_T),
        F.lit(True).alias(_IN_S),
    )
    t = target.select(
        "*",
        F.struct(F.lit(0).alias("b"), F.lit(None).cast(seq_type).alias("s")).alias(_SEQ),
        F.lit(True).alias(_IN_T),
        F.lit(False).alias(_IN_S),
    )
    null_keys = target.where(F.col(key).isNull())
    both = t.where(F.col(key).isNotNull()).unionByName(b)

    aggs = [F.max(_IN_T).alias(_IN_T), F.count_if(_IN_S).alias(_ROWS)]
    for c in cols:
        if c == key:
            continue
        if c in insert_only:
            aggs.append(F.max_by(F.col(c), F.when(F.col(_IN_T), F.lit(1))).alias(c))
        else:
            aggs.append(F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(_SEQ))).alias(c))
    grouped = both.groupBy(key).agg(*aggs)

    def out(c: str) -> Column:
        if c in insert_only:
            v = insert_only[c]
            ins = (F.lit(None) if v is None else v).cast(target.schema[c].dataType)
            return F.when(F.col(_IN_T), F.col(c)).otherwise(ins)
        if c == key and one_batch:
            error = F.raise_error(F.concat(F.lit(f"{_REPEATED}: "), F.col(key).cast("string")))
            return F.when(F.col(_ROWS) > 1, error.cast(target.schema[key].dataType)).otherwise(F.col(key))
        return F.col(c)

    return grouped.select(*[out(c).alias(c) for c in cols]).unionByName(null_keys)


def project_mapping(source: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Map a source onto a target schema with ``{target column: SQL expression}``.

    Expressions are evaluated over the source row, aliased ``src``.
    """
    src = source.alias("src")
    return src.select(*[F.expr(e).alias(t) for t, e in mapping.items()])


def upsert_mapped(
    target: DataFrame,
    source: DataFrame,
    mapping: Mapping[str, str],
    key: str = "product_id",
    source_key: str | None = None,
) -> DataFrame:
    """Update or insert only the mapped columns; a source NULL does overwrite.

    Unmapped target columns are never written: kept on update, NULL on insert.
    Keys only in the target are unchanged. Both sides are large tables, so this
    is one shuffled full outer join on the key, with marker columns telling
    matched, inserted and untouched rows apart.
    """
    source_key = source_key or key
    if key not in mapping:
        raise ValueError(f"the mapping must map the key {key}")
    projected = project_mapping(source.where(F.col(source_key).isNotNull()), mapping)
    missing = [c for c in mapping if c.lower() not in {t.lower() for t in target.columns}]
    if missing:
        raise ValueError(f"mapped columns missing from the target: {missing}")
    s = projected.select(*[F.col(c).alias(_SRC + c) for c in projected.columns], F.lit(True).alias(_IN_S))
    t = target.withColumn(_IN_T, F.lit(True))
    joined = t.join(s, t[key] == s[_SRC + key], "full_outer")
    in_s = F.coalesce(F.col(_IN_S), F.lit(False))
    mapped = {c.lower(): c for c in mapping}

    def out(c: str) -> Column:
        m = mapped.get(c.lower())
        if m is None:
            return F.col(c)
        new = _fitted(F.col(_SRC + m), projected.schema[m].dataType, target.schema[c].dataType)
        return F.when(in_s, new).otherwise(F.col(c))

    return joined.select(*[out(c).alias(c) for c in target.columns])


# ---------------------------------------------------------------- surrogate ids

# Namespace of the name-based (RFC 4122 version 5) product ids.
PRODUCT_ID_NAMESPACE = _uuid.uuid5(_uuid.NAMESPACE_DNS, "products.shopflow")


def name_uuid(*parts: Column, namespace: _uuid.UUID = PRODUCT_ID_NAMESPACE) -> Column:
    """RFC 4122 version-5 UUID of the parts joined by U+001F, lower-case.

    The same parts give the same id on every run and on every executor, so a
    retried write assigns the same ids; version-5 ids never equal random
    (version-4) ids.
    """
    name = F.concat_ws("\u001f", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts])
    digest = F.sha1(F.concat(F.unhex(F.lit(namespace.hex)), F.encode(name, "UTF-8")))
    variant = F.lower(F.conv(
        (F.conv(F.substring(digest, 17, 1), 16, 10).cast("int").bitwiseAND(3)).bitwiseOR(8).cast("string"),
        10, 16,
    ))
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.concat(F.lit("5"), F.substring(digest, 14, 3)),
        F.concat(variant, F.substring(digest, 18, 3)),
        F.substring(digest, 21, 12),
    )


def surrogate_id_backfill(
    df: DataFrame, id_col: str = "uuid", parts: tuple[str, ...] = ("source", "product_id")
) -> DataFrame:
    """Keep existing ids; give rows without one a name-based id of ``parts``."""
    return df.withColumn(id_col, F.coalesce(F.col(id_col), name_uuid(*[F.col(p) for p in parts])))


# ---------------------------------------------------------------- order-tracked merges

ORDER_COL = "_value_order"


def apply_batches_tracked(
    table: DataFrame,
    batches: DataFrame,
    key: str,
    seq: str,
    insert_only: Mapping[str, Column | None] | None = None,
) -> DataFrame:
    """``apply_batches`` on a table that remembers, per column, the batch order of
    its current value (the struct column ``_value_order``).

    A value is replaced only by a non-NULL value of a later batch, so batches
    may be applied in any order, in any grouping and more than once: the result
    always equals applying each batch once, in ``seq`` order. That makes a
    streaming merge independent of file arrival order and safe to replay.
    Rows of a table without ``_value_order`` count as older than any batch.
    """
    insert_only = dict(insert_only or {"created_at": None})
    plain = table.drop(ORDER_COL) if ORDER_COL in table.columns else table
    target = evolve_schema(plain, batches.drop(seq))
    cols = [c for c in target.columns if c != key]
    seq_type = batches.schema[seq].dataType
    # (b, s, f): table rows before batch rows, then batch order; on a tie (the
    # same batch merged again) the incoming rows (f = 1) win over stored ones.
    order_type = T.StructType([T.StructField("b", T.IntegerType()), T.StructField("s", seq_type),
                               T.StructField("f", T.IntegerType())])
    base = F.struct(F.lit(0).alias("b"), F.lit(None).cast(seq_type).alias("s"), F.lit(0).alias("f"))

    def table_order(c: str) -> Column:
        if ORDER_COL in table.columns and c in table.schema[ORDER_COL].dataType.fieldNames():
            stored = F.col(ORDER_COL)[c]
            return F.coalesce(F.struct(stored["b"].alias("b"), stored["s"].alias("s"), F.lit(0).alias("f")), base)
        return base

    t = table.select(
        *_aligned(table, target.schema), *[table_order(c).cast(order_type).alias("__o_" + c) for c in cols],
        F.lit(True).alias(_IN_T), F.lit(False).alias(_IN_S),
    )
    src = batches.where(F.col(key).isNotNull())
    batch_order = F.struct(F.lit(1).alias("b"), F.col(seq).alias("s"), F.lit(1).alias("f")).cast(order_type)
    b = src.select(*_aligned(src, target.schema), *[batch_order.alias("__o_" + c) for c in cols],
                   F.lit(False).alias(_IN_T), F.lit(True).alias(_IN_S))
    both = t.where(F.col(key).isNotNull()).unionByName(b)
    aggs = [F.max(_IN_T).alias(_IN_T), F.max(_IN_S).alias(_IN_S)]
    for c in cols:
        o = F.col("__o_" + c)
        if c in insert_only:
            aggs.append(F.max_by(F.col(c), F.when(F.col(_IN_T), F.lit(1))).alias(c))
            aggs.append(F.max(F.when(F.col(_IN_T), o)).alias("__o_" + c))
        else:
            aggs.append(F.max_by(F.col(c), F.when(F.col(c).isNotNull(), o)).alias(c))
            aggs.append(F.max(F.when(F.col(c).isNotNull(), o)).alias("__o_" + c))
    grouped = both.groupBy(key).agg(*aggs)

    def out(c: str) -> Column:
        if c in insert_only:
            v = insert_only[c]
            ins = (F.lit(None) if v is None else v).cast(target.schema[c].dataType)
            return F.when(F.col(_IN_T), F.col(c)).otherwise(ins)
        return F.col(c)

    order = F.struct(*[F.col("__o_" + c).alias(c) for c in cols]).alias(ORDER_COL)
    merged = grouped.select(F.col(key), *[out(c).alias(c) for c in cols], order).select(*target.columns, ORDER_COL)
    # Rows without a key never match; they stay as they are.
    order_type_all = merged.schema[ORDER_COL].dataType
    null_keys = t.where(F.col(key).isNull()).select(
        *target.columns, F.struct(*[F.col("__o_" + c).alias(c) for c in cols]).cast(order_type_all).alias(ORDER_COL))
    return merged.unionByName(null_keys)
