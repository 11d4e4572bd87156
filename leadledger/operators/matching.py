"""Matching partner rows to leads.

All matches are equi-joins.  Null keys never match (SQL semantics), so the
null group of a dirty key never fans out into a skewed join partition.
Where a contract needs the single best candidate, it is chosen with a
map-side aggregate of a struct (`max(struct(order..., payload...))`), which
stays one row per key and is not sensitive to hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


#: Tasks over which the rows of one key are dealt.
SALTS = 16


def rows_with_keys(df: DataFrame, keys: DataFrame, key: str, spread: str) -> DataFrame:
    """The rows of `df` whose `key` occurs in `keys`.  Rows meet the keys in one of `SALTS` tasks by their `spread` column, so
    no task reads all rows of a key that a third of them carry.  Both sides are shuffled: Spark estimates the keys before they
    are multiplied by the salts, and would send every task a list many times larger than it took it for."""
    wanted = keys.select(key).distinct().withColumn("_salt", F.explode(F.array(*[F.lit(k) for k in range(SALTS)])))
    salted = df.withColumn("_salt", F.pmod(F.hash(spread), F.lit(SALTS)))
    return salted.join(wanted.hint("merge"), [key, "_salt"], "left_semi").drop("_salt")


def join_dealt(left: DataFrame, right: DataFrame, key: str, value: str, most: int = 4000) -> DataFrame:
    """Left join on `key` that adds the right side's non-null `value`, with every pair.  Values are joined as lists of about
    `most` and unfolded after the join.  A key with more values has several lists, which spread its pairs over tasks."""
    # One key in `most` right rows at most: these fit into every task.
    heavy = F.broadcast(right.groupBy(key).count().filter(F.col("count") > most).select(
        key, F.ceil(F.col("count") / most).cast("int").alias("_lists")))
    number = F.coalesce(F.pmod(F.xxhash64(value), F.col("_lists")), F.lit(0)).cast("int")
    lists = right.join(heavy, key, "left").groupBy(key, number.alias("_list")).agg(F.collect_list(value).alias("_values"))
    numbers = F.sequence(F.lit(0), F.coalesce("_lists", F.lit(1)) - 1)
    asked = left.join(heavy, key, "left").withColumn("_list", F.explode(numbers))
    # A key with several lists has a match in some of them, so an empty one adds no row without a match.
    found = asked.join(lists, [key, "_list"], "left").filter(F.col("_lists").isNull() | F.col("_values").isNotNull())
    return found.select(*left.columns, F.explode_outer("_values").alias(value))


def latest_per_key(df: DataFrame, key: str, order: list[str], payload: list[str], prefix: str = "") -> DataFrame:
    """One row per non-null key: the row with the greatest `order` tuple, with its payload.
    Aggregates partially before the shuffle, so a hot key costs one row per task."""
    fields = [F.col(c) for c in order + [p for p in payload if p not in order]]
    present = F.col(key).isNotNull()
    for c in order:
        present = present & F.col(c).isNotNull()
    best = (
        df.filter(present)
        .groupBy(key)
        .agg(F.max(F.struct(*fields)).alias("_best"))
    )
    return best.select(F.col(key), *[F.col("_best")[c].alias(prefix + c) for c in order + [p for p in payload if p not in order]])


def _tier_keys(df: DataFrame, tiers: list[tuple[str, str]]) -> DataFrame:
    """One row per (row, tier) whose key is not null: (_wf_rank, _wf_key) plus the row."""
    keys = F.array(*[
        F.struct(F.lit(rank).alias("r"), F.col(c).cast("string").alias("k")) for rank, (_, c) in enumerate(tiers)
    ])
    return df.withColumn("_wf", F.explode(keys)).filter(F.col("_wf.k").isNotNull()).select(
        "*", F.col("_wf.r").alias("_wf_rank"), F.col("_wf.k").alias("_wf_key")
    ).drop("_wf")


def waterfall(left: DataFrame, right: DataFrame, tiers: list[tuple[str, str, str]], key: str,
              right_cols: list[str], tier_col: str = "match_tier", best_by: str | None = None) -> DataFrame:
    """Match `left` rows tier by tier: a row matched in a tier takes every right row that
    matches there and is not offered to later tiers; the residue appears once with null
    right columns and tier 'none'.

    `tiers` is a list of (name, left key column, right key column); null keys never
    match and `key` identifies a left row.  All tiers are matched in one equi-join on
    (tier, key value): both sides are exploded into one row per non-null tier key, so
    each side is read and shuffled once.  The first tier that matches is then chosen
    per left row with a window over that row's candidates, and the left join back keeps
    the residue.  With `best_by`, only the candidate of the first tier with the largest
    `best_by` value is kept, so each left row appears once."""
    names = [t[0] for t in tiers]
    lk = _tier_keys(left.select(key, *[t[1] for t in tiers]).dropDuplicates([key]), [(n, t[1]) for n, t in zip(names, tiers)])
    rk = _tier_keys(right.select(*right_cols, *[t[2] for t in tiers if t[2] not in right_cols]),
                    [(n, t[2]) for n, t in zip(names, tiers)])
    if best_by is not None:
        # Only one candidate per key can win, so a key with many costs the join a single row.
        best = F.max(F.struct(best_by, *[c for c in right_cols if c != best_by])).alias("_best")
        rk = rk.groupBy("_wf_rank", "_wf_key").agg(best).select("_wf_rank", "_wf_key", "_best.*").hint("merge")
    cand = lk.select(key, "_wf_rank", "_wf_key").join(
        rk.select("_wf_rank", "_wf_key", *right_cols), ["_wf_rank", "_wf_key"]
    )
    if best_by is None:
        first = cand.withColumn("_wf_first", F.min("_wf_rank").over(Window.partitionBy(key))).filter(
            F.col("_wf_rank") == F.col("_wf_first")
        )
    else:
        order = Window.partitionBy(key).orderBy(F.col("_wf_rank").asc(), F.col(best_by).desc())
        first = cand.withColumn("_wf_n", F.row_number().over(order)).filter(F.col("_wf_n") == 1)
    tier_name = F.element_at(F.array(*[F.lit(n) for n in names]), (F.col("_wf_rank") + 1).cast("int"))
    matched = first.select(key, tier_name.alias(tier_col), *right_cols)
    out = left.join(matched, key, "left")
    return out.withColumn(tier_col, F.coalesce(F.col(tier_col), F.lit("none")))


def two_way(ours: DataFrame, theirs: DataFrame, key: str, side_col: str = "side") -> DataFrame:
    """Full outer comparison of two key sets: 'both', 'ours_only' or 'theirs_only'."""
    o = ours.select(F.col(key)).filter(F.col(key).isNotNull()).distinct().withColumn("_ours", F.lit(True))
    t = theirs.select(F.col(key)).filter(F.col(key).isNotNull()).distinct().withColumn("_theirs", F.lit(True))
    j = o.join(t, key, "full_outer")
    return j.select(
        key,
        F.when(F.col("_ours") & F.col("_theirs"), F.lit("both"))
        .when(F.col("_ours"), F.lit("ours_only"))
        .otherwise(F.lit("theirs_only"))
        .alias(side_col),
    )
