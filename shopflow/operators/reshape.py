"""Reshaping: wide per-category layouts, column profiles and pruning.

Specification labels found in the data become columns of the category
tables. The set of labels is data-dependent, so building those tables needs
one small action: the distinct ``(group, label)`` pairs, a vocabulary of
label names (it grows with the number of distinct labels, not with rows).
Profiles and column sets are single ``groupBy`` passes over all categories at
once, never one job per category.
"""

from __future__ import annotations

from collections import OrderedDict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPECS = "specs"


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


# ------------------------------------------------------------ profiles


def spec_pair_rows(df: DataFrame, keep: tuple[str, ...] = ("category",)) -> DataFrame:
    """One row per (row, group, label) held in ``specs``: keep columns, group, label, value."""
    g = df.select(*keep, F.explode(SPECS).alias("spec_group", "_labels"))
    return g.select(*keep, "spec_group", F.explode("_labels").alias("label", "value"))


def non_null_profile(normalized: DataFrame, category: str = "category") -> DataFrame:
    """Non-NULL counts of every column (and every spec pair) per non-NULL category."""
    rows = normalized.where(F.col(category).isNotNull())
    cols = [c for c in rows.columns if c != category]
    counts = rows.groupBy(category).agg(*[F.count(F.col(_q(c))).alias(c) for c in cols])
    core = counts.unpivot([category], cols, "column_name", "non_null")
    pairs = spec_pair_rows(rows, (category,)).groupBy(
        category, F.concat_ws(".", "spec_group", "label").alias("column_name")).agg(F.count(F.lit(1)).alias("non_null"))
    return core.unionByName(pairs)


def label_column_name(group: Column, label: Column, core: list[str]) -> Column:
    """The wide column of a spec label: the label, or ``group_label`` when the
    label is named like a core column."""
    return F.when(label.isin(*core), F.concat(group, F.lit("_"), label)).otherwise(label)


def category_column_sets(normalized: DataFrame, category: str = "category", key: str = "product_id") -> DataFrame:
    """Per category, the columns its wide table keeps: non-empty core columns,
    spec label columns with a value, and always the key."""
    rows = normalized.where(F.col(category).isNotNull())
    core = [c for c in rows.columns if c != SPECS]
    others = [c for c in core if c != category]
    counts = rows.groupBy(category).agg(*[F.count(F.col(_q(c))).alias(c) for c in others])
    core_kept = counts.unpivot([category], others, "column_name", "n").where(
        (F.col("n") > 0) | (F.col("column_name") == key)).select(category, "column_name")
    # The category column itself is never NULL within its own category.
    core_kept = core_kept.unionByName(counts.select(category, F.lit(category).alias("column_name")))
    labels = spec_pair_rows(rows, (category,)).where(F.col("value").isNotNull()).select(
        category, label_column_name(F.col("spec_group"), F.col("label"), core).alias("column_name"))
    return core_kept.unionByName(labels).distinct()


# ------------------------------------------------------------ pruning


def drop_null_columns(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Remove columns that are NULL in every row (one aggregate pass).

    Only SQL NULL counts as missing: '', [] and NaN keep a column. A frame
    without rows loses every column not in ``keep``.
    """
    counts = df.agg(*[F.count(F.col(_q(c))).alias(c) for c in df.columns]).first()
    kept = [c for c in df.columns if c in keep or (counts is not None and counts[c] > 0)]
    return df.select(*[F.col(_q(c)) for c in kept])


# ------------------------------------------------------------ wide layouts


def spec_pairs_index(df: DataFrame) -> list[tuple[str, str]]:
    """The distinct ``(group, label)`` pairs held in ``specs``, sorted."""
    pairs = spec_pair_rows(df, ()).select("spec_group", "label").distinct().collect()
    return sorted((r["spec_group"], r["label"]) for r in pairs)


def label_columns(pairs: list[tuple[str, str]], core: list[str]) -> list[Column]:
    """Wide columns for spec labels, read from ``specs``.

    A label shared by several groups takes the last non-NULL value in
    group-name order; a label named like a core column gets one
    ``group_label`` column per group instead.
    """
    by_label: dict[str, list[str]] = {}
    for g, lab in pairs:
        by_label.setdefault(lab, []).append(g)
    cols = []
    for lab in sorted(by_label):
        groups = sorted(by_label[lab])
        if lab in core:
            for g in groups:
                cols.append(F.col(SPECS)[g][lab].alias(f"{g}_{lab}"))
        else:
            vals = [F.col(SPECS)[g][lab] for g in reversed(groups)]
            cols.append((vals[0] if len(vals) == 1 else F.coalesce(*vals)).alias(lab))
    return cols


def specs_to_columns(df: DataFrame, keep: list[str] | None = None, pairs: list[tuple[str, str]] | None = None) -> DataFrame:
    """``keep`` columns (default: all but ``specs``) plus one column per spec label."""
    keep = keep if keep is not None else [c for c in df.columns if c != SPECS]
    pairs = pairs if pairs is not None else spec_pairs_index(df)
    return df.select(*[F.col(_q(c)) for c in keep], *label_columns(pairs, keep))


def flatten_structs(df: DataFrame, on_collision: str = "overwrite") -> DataFrame:
    """Lift struct children one level up, without prefix, dropping the parent.

    A child named like its parent takes the parent's place. A child named like
    another column: ``overwrite`` replaces it (even with NULL), ``coalesce``
    keeps the existing value where the child is NULL, ``prefix`` names the
    child ``parent_child`` instead. Arrays and maps stay as they are.
    """
    if on_collision not in ("overwrite", "coalesce", "prefix"):
        raise ValueError(f"unknown collision rule {on_collision}")
    cols: OrderedDict[str, Column] = OrderedDict((f.name, F.col(_q(f.name))) for f in df.schema.fields)
    for f in df.schema.fields:
        if not isinstance(f.dataType, T.StructType):
            continue
        parent = f.name
        took_name = False
        for child in f.dataType.fields:
            value = F.col(_q(parent))[child.name]
            name = child.name
            if name == parent:
                cols[parent] = value
                took_name = True
                continue
            if name in cols:
                if on_collision == "prefix":
                    cols[f"{parent}_{name}"] = value
                    continue
                if on_collision == "coalesce":
                    value = F.coalesce(value, cols[name])
            cols[name] = value
        if not took_name:
            cols.pop(parent, None)
    return df.select(*[c.alias(n) for n, c in cols.items()])


def wide_schema(core: T.StructType, pairs: list[tuple[str, str]]) -> T.StructType:
    """Core fields plus one struct of string labels per specification group."""
    groups: dict[str, list[str]] = {}
    for g, lab in pairs:
        groups.setdefault(g, []).append(lab)
    fields = list(core.fields)
    have = {f.name for f in fields}
    for g in sorted(groups):
        if g in have:
            continue
        fields.append(T.StructField(g, T.StructType([T.StructField(lab, T.StringType()) for lab in sorted(groups[g])])))
    return T.StructType(fields)


def wide_raw(lines: DataFrame, core_ddl: str, pairs: list[tuple[str, str]], spark: SparkSession) -> DataFrame:
    """Landed lines in the wide raw layout: each spec group a top-level struct."""
    core = spark.createDataFrame([], core_ddl).schema
    schema = wide_schema(core, pairs)
    return lines.select(F.from_json(F.col("line"), schema).alias("r")).select("r.*")
