"""Host records over time: each version with the period in which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.keys import keep_first
from staylens.operators.dimensions import STAR_CTES_SQL
from staylens.schemas import HOST_COLUMNS

RECORD_COLUMNS = [c for c in HOST_COLUMNS if c != "host_id"]


def dim_host_history(eligible: DataFrame) -> DataFrame:
    """One row per host and version of its record, valid from valid_from up to and with valid_to.

    A host's record on a scrape date is that of its row with the greatest listing id. Successive dates
    with the same record, nulls included, are one version; it holds until the day before the next one, and
    the last version has no valid_to. A record that returns later is a new version. Each host is first
    reduced to one row per scrape date, so the windows hold no more rows than there are dates.
    """
    rows = eligible.where("host_id is not null").select(*HOST_COLUMNS, "last_scraped", "id")
    daily = keep_first(rows, ["host_id", "last_scraped"], [F.col("id").desc()])
    by_date = Window.partitionBy("host_id").orderBy("last_scraped")
    record = F.struct(*RECORD_COLUMNS)
    versions = daily.withColumn("previous", F.lag(record).over(by_date)).where(F.col("previous").isNull() | ~record.eqNullSafe(F.col("previous")))
    until = F.date_sub(F.lead("last_scraped").over(by_date), 1)
    return versions.select("host_id", F.col("last_scraped").alias("valid_from"), until.alias("valid_to"), *RECORD_COLUMNS)


DIM_HOST_HISTORY_SQL = STAR_CTES_SQL + f"""
, daily AS (
    SELECT *, md5(concat_ws('|', {", ".join(f"coalesce(md5(CAST({c} AS VARCHAR)), '~')" for c in RECORD_COLUMNS)})) AS record
    FROM eligible WHERE host_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY host_id, last_scraped ORDER BY id DESC) = 1
),
changed AS (
    SELECT * FROM daily
    QUALIFY lag(record) OVER (PARTITION BY host_id ORDER BY last_scraped) IS DISTINCT FROM record
)
SELECT host_id, last_scraped AS valid_from,
       CAST(lead(last_scraped) OVER (PARTITION BY host_id ORDER BY last_scraped) - INTERVAL 1 DAY AS DATE) AS valid_to,
       {", ".join(RECORD_COLUMNS)}
FROM changed"""
