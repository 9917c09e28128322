"""How far the values of each listing column moved from one snapshot to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.parsing import typed_sql
from staylens.operators.staging import LISTING_CTES_SQL, _duckdb_failed
from staylens.schemas import JUNE_SNAPSHOT, LISTING_COLUMNS, SEPTEMBER_SNAPSHOT, STAGED_TYPES, TYPED_COLUMNS
from staylens.session import stored

SNAPSHOTS = {"june": JUNE_SNAPSHOT, "september": SEPTEMBER_SNAPSHOT}

#: Columns whose values have no order: these are compared value by value.
UNORDERED = [c for c in LISTING_COLUMNS if STAGED_TYPES[c][0] in ("text", "flag")]


def within(snapshot: str) -> Column:
    return F.col("snapshot_date") == F.lit(SNAPSHOTS[snapshot]).cast("date")


def value_shares(ingested: DataFrame) -> DataFrame:
    """Per column and snapshot: the shares of rows that were null before typing and that broke the typing rule."""
    kept = ingested.groupBy("snapshot_date").agg(
        F.count("*").alias("rows"),
        *[f(c).alias(f"{kind}_{c}") for c in LISTING_COLUMNS for kind, f in (
            ("null", lambda c: F.count_if(F.col(c).isNull())), ("failed", lambda c: F.count_if(F.expr(f"`{c}` IS NOT NULL AND ({typed_sql(c)}) IS NULL"))))])
    parts = ", ".join(f"'{c}', `null_{c}`, `failed_{c}`" for c in LISTING_COLUMNS)
    long = kept.selectExpr("snapshot_date", "rows", f"stack({len(LISTING_COLUMNS)}, {parts}) AS (column_name, nulls, failed)")
    shares = [F.max(F.when(within(s), F.col(part) / F.col("rows"))).alias(f"{s}_{name}_share") for part, name in (("nulls", "null"), ("failed", "failed")) for s in SNAPSHOTS]
    return long.groupBy("column_name").agg(*shares)


def value_counts(ingested: DataFrame) -> DataFrame:
    """Per column and distinct typed value: its rows in each snapshot. Ordered values are numbers, others text."""
    def number(c: str) -> str:
        return f"CAST({f'unix_date({typed_sql(c)})' if STAGED_TYPES[c][0] == 'date' else typed_sql(c)} AS DECIMAL(28, 6))"

    none = {"text": "CAST(NULL AS STRING)", "number": "CAST(NULL AS DECIMAL(28, 6))"}
    parts = ", ".join(f"'{c}', CAST({typed_sql(c)} AS STRING), {none['number']}" if c in UNORDERED else f"'{c}', {none['text']}, {number(c)}" for c in LISTING_COLUMNS)
    values = ingested.selectExpr("snapshot_date", f"stack({len(LISTING_COLUMNS)}, {parts}) AS (column_name, text, number)")
    return values.where("text IS NOT NULL OR number IS NOT NULL").groupBy("column_name", "text", "number").agg(*[F.count_if(within(s)).alias(s) for s in SNAPSHOTS])


def distances(counts: DataFrame) -> DataFrame:
    """Per column, half the sum of differences of value shares, or the greatest difference of running shares where values have an order.

    Running counts add up within ranges of values first, then over the few ranges, so that a column with as
    many values as rows is no task's alone.
    """
    ranged = stored(counts.repartitionByRange("column_name", "number").withColumn("part", F.spark_partition_id()), "values")
    parts = ranged.groupBy("column_name", "part").agg(*[F.sum(s).alias(f"{s}_part") for s in SNAPSHOTS])
    column, earlier = Window.partitionBy("column_name"), Window.partitionBy("column_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("column_name", "part", *[f(f"{s}_part", w).alias(f"{s}_{name}") for s in SNAPSHOTS for name, f, w in (
        ("before", lambda c, w: F.coalesce(F.sum(c).over(w), F.lit(0)), earlier), ("total", lambda c, w: F.sum(c).over(w), column))])
    upto = Window.partitionBy("column_name", "part").orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def gap(count: dict[str, Column]) -> Column:
        return F.abs(F.try_divide(count["june"], F.col("june_total")) - F.try_divide(count["september"], F.col("september_total")))

    ordered = ranged.where("number IS NOT NULL").withColumns({f"{s}_upto": F.sum(s).over(upto) for s in SNAPSHOTS}).join(offsets, ["column_name", "part"])
    running = ordered.groupBy("column_name").agg(F.max(gap({s: F.col(f"{s}_before") + F.col(f"{s}_upto") for s in SNAPSHOTS})).alias("distance"))
    single = ranged.where("text IS NOT NULL").join(offsets, ["column_name", "part"])
    return running.unionByName(single.groupBy("column_name").agg((F.sum(gap({s: F.col(s) for s in SNAPSHOTS})) / 2).alias("distance")))


def snapshot_drift(ingested: DataFrame) -> DataFrame:
    """Per required column: null and failed shares in the June and September snapshots, and how far its values moved.

    ``ingested`` holds text rows with null tokens made null and their snapshot_date. The distance lies in 0 to 1,
    is 0 for equal distributions, and null if either snapshot has no value. Shares are null for a snapshot without rows.
    """
    return value_shares(ingested).join(distances(value_counts(ingested)), "column_name", "left")


def _column_sql(c: str) -> str:
    shares = ", ".join(
        f"(SELECT {what} / nullif(count(*), 0) FROM ingested WHERE snapshot_date = DATE '{day}') AS {s}_{name}_share"
        for name, what in (("null", f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE)"),
                           ("failed", f"CAST(coalesce(sum({_duckdb_failed(c)}), 0) AS DOUBLE)" if c in TYPED_COLUMNS else "CAST(0 AS DOUBLE)"))
        for s, day in SNAPSHOTS.items())
    counts = ", ".join(f"count(*) FILTER (WHERE snapshot_date = DATE '{day}') AS {s}" for s, day in SNAPSHOTS.items())
    gap = "abs({0} / nullif(sum(june) OVER (), 0) - {1} / nullif(sum(september) OVER (), 0))"
    if c in UNORDERED:
        distance = f"SELECT sum(g) / 2 FROM (SELECT {gap.format('june', 'september')} AS g FROM counts)"
    else:
        distance = f"SELECT max(g) FROM (SELECT {gap.format('sum(june) OVER (ORDER BY v)', 'sum(september) OVER (ORDER BY v)')} AS g FROM counts)"
    return f"""SELECT '{c}' AS column_name, {shares},
       (WITH counts AS (SELECT {c} AS v, {counts} FROM staged WHERE {c} IS NOT NULL GROUP BY {c}) {distance}) AS distance"""


SNAPSHOT_DRIFT_SQL = LISTING_CTES_SQL + "\n" + "\nUNION ALL\n".join(_column_sql(c) for c in LISTING_COLUMNS)
