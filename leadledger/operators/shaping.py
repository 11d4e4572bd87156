"""Generic shaping of partner tables: conform, override, redact, totals, routes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_empty(df: DataFrame, axis: str = "rows") -> DataFrame:
    """Drop all-null rows (axis 'rows') or all-null columns (axis 'columns', one
    aggregate pass counting the non-null values of every column)."""
    if axis == "rows":
        return df.na.drop(how="all")
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in df.columns]).first().asDict()
    return df.select(*[c for c in df.columns if counts[c] > 0])


def conform(df: DataFrame, mapping: dict[str, str], schema: dict[str, str],
            constants: dict[str, object] | None = None) -> DataFrame:
    """Select and rename (`mapping` target -> source), cast to `schema` (target -> type,
    with try_cast so a bad value becomes null), and add constant or null columns."""
    cols = []
    for target, dtype in schema.items():
        if constants and target in constants:
            cols.append(F.lit(constants[target]).cast(dtype).alias(target))
        elif target in mapping and mapping[target] in df.columns:
            cols.append(F.col(mapping[target]).try_cast(dtype).alias(target))
        else:
            cols.append(F.lit(None).cast(dtype).alias(target))
    return df.select(*cols)


def override_where(df: DataFrame, condition: Column, values: dict[str, Column | object]) -> DataFrame:
    """Conditional update: where `condition` holds, columns take the given values."""
    return df.withColumns({
        c: F.when(condition, v if isinstance(v, Column) else F.lit(v)).otherwise(F.col(c)) for c, v in values.items()
    })


def redact(df: DataFrame, drop: list[str], substitute: dict[str, str] | None = None) -> DataFrame:
    """Partner-safe copy: personal columns dropped; `substitute` puts another column's value
    (a token or lead id) in place of a personal one."""
    out = df
    for target, source in (substitute or {}).items():
        out = out.withColumn(target, F.col(source).cast("string"))
    return out.drop(*[c for c in drop if c not in (substitute or {})])


def present_in(df: DataFrame, other: DataFrame, key: str, or_else: Column | None = None) -> DataFrame:
    """Rows whose key occurs in `other` (a semi join); with `or_else`, also rows for which
    that predicate holds.  The OR form joins to the distinct keys, so no row repeats."""
    if or_else is None:
        return df.join(other.select(key), key, "left_semi")
    keys = other.select(F.col(key).alias("_present_key")).distinct()
    j = df.join(keys, df[key] == keys["_present_key"], "left")
    return j.filter(F.col("_present_key").isNotNull() | or_else).drop("_present_key")


def with_total(df: DataFrame, keys: list[str], measures: list[Column], label: str = "TOTAL") -> DataFrame:
    """Per-group measures plus one grand-total row whose keys read `label`, computed in
    one pass with grouping sets; null group values stay their own group, and labels are
    never summed."""
    g = df.groupingSets([keys, []], *keys).agg(*measures, F.grouping_id().alias("_gid"))
    # Grouping sets give no row at all for no input, so the total's row is joined in: it is there in any case.
    total = df.sparkSession.range(1).select(F.lit(True).alias("_total"))
    g = g.withColumn("_is_total", F.col("_gid") > 0).join(total, F.col("_is_total") == F.col("_total"), "full")
    is_total = F.col("_total").isNotNull()
    counts = {f.name for f in g.schema if f.dataType.typeName() in ("long", "integer")}
    return g.select(
        *[F.when(is_total, F.lit(label)).otherwise(F.col(k).cast("string")).alias(k) for k in keys],
        *[F.coalesce(c, F.lit(0)).alias(c) if c in counts else c for c in g.columns if c not in keys and c[0] != "_"],
    )


def write_routes(df: DataFrame, path: str, route_col: str = "route") -> None:
    """One output folder per route value (`<path>/<route_col>=<value>`), in one write."""
    df.write.mode("overwrite").partitionBy(route_col).parquet(path)
