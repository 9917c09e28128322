"""Typing of appended listings, and the data-quality reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.parsing import (
    duckdb_null_tokens_sql,
    duckdb_typed_sql,
    failed_sql,
    is_null_token,
    null_tokens_sql,
    typed_sql,
)
from staylens.schemas import LISTING_COLUMNS, NULL_TOKENS, TYPED_COLUMNS

SOURCE_COLUMNS = ("source_id", "snapshot_date")
RAW_KEYS = ("raw_id", "raw_last_scraped")


def stage_listings(ingested: DataFrame) -> DataFrame:
    """Type the 40 columns; a value breaking its rule becomes null and counts in parse_errors.

    One output row per input row. Lineage columns (source_id, snapshot_date) and the key
    text as landed (raw_id, raw_last_scraped), when present, pass through after parse_errors.
    """
    extra = [c for c in (*SOURCE_COLUMNS, *RAW_KEYS) if c in ingested.columns]
    typed = ingested.selectExpr(
        *[f"{typed_sql(c)} AS `{c}`" for c in LISTING_COLUMNS],
        *[f"`{c}` AS `_raw_{c}`" for c in TYPED_COLUMNS],
        *extra,
    )
    errors = " + ".join(f"CAST(`_raw_{c}` IS NOT NULL AND `{c}` IS NULL AS INT)" for c in TYPED_COLUMNS)
    return typed.selectExpr(*[f"`{c}`" for c in LISTING_COLUMNS], f"CAST({errors} AS INT) AS parse_errors", *extra)


def fact_eligible(staged: DataFrame) -> DataFrame:
    """Staged rows that may enter the fact: id and last_scraped both present."""
    return staged.filter(F.col("id").isNotNull() & F.col("last_scraped").isNotNull())


def parse_error_report(ingested: DataFrame) -> DataFrame:
    """Per typed column: values present after null-token handling, and how many failed typing.

    One pass computes all 62 counts; the result is then unpivoted to one row per column.
    """
    aggs = []
    for name in TYPED_COLUMNS:
        aggs += [f"count(`{name}`) AS `p_{name}`", f"count_if({failed_sql(name)}) AS `f_{name}`"]
    wide = ingested.selectExpr(*aggs)
    pairs = ", ".join(f"'{n}', `p_{n}`, `f_{n}`" for n in TYPED_COLUMNS)
    return wide.selectExpr(f"stack({len(TYPED_COLUMNS)}, {pairs}) as (column_name, present, failed)") \
        .select("column_name", F.col("present").cast("bigint"), F.col("failed").cast("bigint"))


def column_null_profile(landed: DataFrame) -> DataFrame:
    """Per loaded file and required column: raw nulls, null tokens and real values.

    ``landed`` holds the raw text rows of loaded files with source_id. Counts are
    partial-aggregated per file before the shuffle, so a file's size never matters.
    """
    aggs = []
    for name in LISTING_COLUMNS:
        c = F.col(name)
        aggs += [
            F.count_if(c.isNull()).alias(f"n_{name}"),
            F.count_if(is_null_token(c)).alias(f"t_{name}"),
            F.count_if(c.isNotNull() & ~is_null_token(c)).alias(f"v_{name}"),
        ]
    wide = landed.groupBy("source_id").agg(*aggs)
    parts = ", ".join(f"'{n}', n_{n}, t_{n}, v_{n}" for n in LISTING_COLUMNS)
    return wide.selectExpr(
        "source_id", f"stack({len(LISTING_COLUMNS)}, {parts}) as (column_name, raw_null, token, filled)"
    ).select("source_id", "column_name", *[F.col(c).cast("bigint") for c in ("raw_null", "token", "filled")])


def quarantine_listing_rows(landed: DataFrame) -> DataFrame:
    """Loaded rows that cannot enter the fact, with the reason and the raw key text.

    'bad_id' when the id is null after typing, else 'bad_last_scraped'. The raw
    values are as landed, before null-token handling.
    """
    typed_id = F.expr(typed_sql("id", f"({null_tokens_sql('id')})"))
    typed_date = F.expr(typed_sql("last_scraped", f"({null_tokens_sql('last_scraped')})"))
    reason = F.when(typed_id.isNull(), F.lit("bad_id")).when(typed_date.isNull(), F.lit("bad_last_scraped"))
    return landed.select(
        "source_id", F.col("id").alias("raw_id"), F.col("last_scraped").alias("raw_last_scraped"),
        reason.alias("reason"),
    ).filter(F.col("reason").isNotNull())


def divided_rows(landed: DataFrame) -> DataFrame:
    """Staged rows with their key text as landed, the reason that keeps them out of the fact, and their part.

    ``part`` is 'quarantined' for rows with a reason, else 'staged'.
    """
    ingested = landed.selectExpr(
        *[f"{null_tokens_sql(c)} AS `{c}`" for c in LISTING_COLUMNS], *SOURCE_COLUMNS, "id AS raw_id", "last_scraped AS raw_last_scraped")
    reason = F.when(F.col("id").isNull(), F.lit("bad_id")).when(F.col("last_scraped").isNull(), F.lit("bad_last_scraped"))
    part = F.when(F.col("reason").isNull(), F.lit("staged")).otherwise(F.lit("quarantined"))
    return stage_listings(ingested).withColumn("reason", reason).withColumn("part", part)


def duplicate_listing_keys(staged: DataFrame) -> DataFrame:
    """Grain keys (id, last_scraped) held by two or more staged rows.

    copies counts the rows, distinct_versions the distinct rows over the 40 columns
    (null equal to null, as struct fields), files the distinct source files. Both
    distinct counts are partial-aggregated per (key, value) before the shuffle, so a
    key with a huge group of copies still moves few rows.
    """
    others = [c for c in LISTING_COLUMNS if c not in ("id", "last_scraped")]
    return (
        fact_eligible(staged)
        .groupBy("id", "last_scraped")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("copies"),
            F.count_distinct(F.struct(*others)).cast("bigint").alias("distinct_versions"),
            F.count_distinct("source_id").cast("bigint").alias("files"),
        )
        .filter(F.col("copies") >= 2)
    )



# Reference SQL (DuckDB dialect) over the raw tables registered as views under their
# names. The common table expressions state the ingest, staging and fact rules
# independently of the Spark plans above; tests compare each job with its query.

def _desc(cols) -> str:
    """Trailing tie-break of the jobs: the row's values, largest first, nulls last."""
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


def _listing_ctes() -> str:
    grain_rest = [c for c in LISTING_COLUMNS if c not in ("id", "last_scraped")] + ["source_id", "snapshot_date"]
    latest_rest = [c for c in LISTING_COLUMNS if c != "id"] + ["source_id", "snapshot_date"]
    required = ", ".join(f"'{c}'" for c in LISTING_COLUMNS)
    ingested = ", ".join(f"{duckdb_null_tokens_sql('s.' + c)} AS {c}" for c in LISTING_COLUMNS)
    typed = ", ".join(f"{duckdb_typed_sql(c, c)} AS {c}" for c in LISTING_COLUMNS)
    errors = " + ".join(_duckdb_failed(c) for c in TYPED_COLUMNS)
    return f"""
WITH loaded_files AS (
    SELECT source_id, snapshot_date FROM listing_files
    WHERE http_status = 200 AND error IS NULL AND header IS NOT NULL
      AND list_has_all(header, [{required}])
),
landed AS (
    SELECT s.*, f.snapshot_date FROM listing_snapshots s JOIN loaded_files f ON s.source_id = f.source_id
),
ingested AS (SELECT {ingested}, s.source_id, s.snapshot_date FROM landed s),
staged AS (
    SELECT {typed}, CAST({errors} AS INTEGER) AS parse_errors, source_id, snapshot_date FROM ingested
),
eligible AS (SELECT * FROM staged WHERE id IS NOT NULL AND last_scraped IS NOT NULL),
fact_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id, last_scraped
                                     ORDER BY snapshot_date DESC, source_id DESC, {_desc(grain_rest)}) AS rn
        FROM eligible) WHERE rn = 1
),
latest_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id
                                     ORDER BY last_scraped DESC, snapshot_date DESC, source_id DESC,
                                              {_desc(latest_rest)}) AS rn
        FROM eligible) WHERE rn = 1
)"""


def _duckdb_failed(c: str) -> str:
    return f"CAST({c} IS NOT NULL AND ({duckdb_typed_sql(c, c)}) IS NULL AS INTEGER)"


def _tokens() -> str:
    return ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


LISTING_CTES_SQL = _listing_ctes()

LISTINGS_INGEST_SQL = LISTING_CTES_SQL + "\nSELECT * EXCLUDE (source_id, snapshot_date) FROM ingested"

STAGE_LISTINGS_SQL = LISTING_CTES_SQL + "\nSELECT * EXCLUDE (source_id, snapshot_date) FROM staged"

LATEST_LISTING_PER_ID_SQL = LISTING_CTES_SQL + \
    "\nSELECT * EXCLUDE (parse_errors, source_id, snapshot_date) FROM latest_rows"

PARSE_ERROR_REPORT_SQL = LISTING_CTES_SQL + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS present, sum({_duckdb_failed(c)}) AS failed FROM ingested"
    for c in TYPED_COLUMNS
)

COLUMN_NULL_PROFILE_SQL = LISTING_CTES_SQL + "\n" + "\nUNION ALL\n".join(
    f"SELECT source_id, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS raw_null, "
    f"count(*) FILTER (WHERE {c} IN ({_tokens()})) AS token, "
    f"count(*) FILTER (WHERE {c} NOT IN ({_tokens()})) AS filled FROM landed GROUP BY source_id"
    for c in LISTING_COLUMNS
)

DUPLICATE_LISTING_KEYS_SQL = LISTING_CTES_SQL + f"""
SELECT id, last_scraped, count(*) AS copies,
       count(DISTINCT struct_pack({", ".join(f"{c} := {c}" for c in LISTING_COLUMNS if c not in ("id", "last_scraped"))})) AS distinct_versions,
       count(DISTINCT source_id) AS files
FROM eligible GROUP BY id, last_scraped HAVING count(*) >= 2"""

QUARANTINE_LISTING_ROWS_SQL = LISTING_CTES_SQL + f"""
SELECT source_id, id AS raw_id, last_scraped AS raw_last_scraped,
       CASE WHEN ({duckdb_typed_sql("id", duckdb_null_tokens_sql("id"))}) IS NULL THEN 'bad_id'
            ELSE 'bad_last_scraped' END AS reason
FROM landed
WHERE ({duckdb_typed_sql("id", duckdb_null_tokens_sql("id"))}) IS NULL
   OR ({duckdb_typed_sql("last_scraped", duckdb_null_tokens_sql("last_scraped"))}) IS NULL"""
