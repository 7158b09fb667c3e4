"""What users do, from STAGING: activity by day, kept in step with refreshes, and how signups turn into purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import tables
from strata.functions.time import micros_between
from strata.plans import catalog
from strata.plans.fs import stored
from strata.plans.lake import PARTITION, DatasetStore
from strata.plans.load_jobs import ingest_for
from strata.plans.refresh import DatasetLock, refresh

DAILY = "USER_EVENTS_DAILY"
DAILY_SCHEMA = "EVENT_DAY date, COUNTRY string, EVENT_TYPE string, events bigint, accounts bigint"


def daily_activity_refresh(spark: SparkSession, d: str) -> DataFrame:
    """Publish daily activity from STAGING as it stands, refresh the events dataset, and bring the changed days up to date."""
    ing = ingest_for(spark, d, "daily-activity")
    update_daily(ing.store)
    refresh(ing)
    update_daily(ing.store)
    return spark.table(catalog.qualified(ing.spec, "CURATED", DAILY))


def daily_activity(staging: DataFrame) -> DataFrame:
    """Rows and accounts (distinct IDs) per day, country and event type. NULL is a group of its own in each."""
    return (staging.select(F.to_date("EVENT_DATE").alias("EVENT_DAY"), "COUNTRY", "EVENT_TYPE", "ID")
            .groupBy("EVENT_DAY", "COUNTRY", "EVENT_TYPE").agg(F.count("*").alias("events"), F.count_distinct("ID").alias("accounts")))


def update_daily(store: DatasetStore) -> int:
    """Bring the curated table of daily activity in step with STAGING. Returns the number of days written anew.

    A digest of each day's rows is kept beside the table. Whatever changed STAGING (a merge, a reload, an
    erasure), only days whose digest differs are counted again, and only their files are replaced. The
    digests are stored last, so a run that stops part way is made good by the next.
    """
    spark, home = store.spark, store.subset_dir(DAILY)
    path = f"{home}/days"
    with DatasetLock(store):
        store.finish_change()
        staging = store.staging()
        day, known = F.to_date("EVENT_DATE"), [F.col(c).isNull() for c in ("COUNTRY", "EVENT_TYPE")]
        row = F.xxhash64("COUNTRY", known[0], "EVENT_TYPE", known[1], "ID").cast("decimal(38,0)")
        now = stored(staging.groupBy(day.alias("EVENT_DAY")).agg(F.sum(row).alias("digest"), F.count("*").alias("rows")), "day-digests")
        before = store.read_version(f"{home}/digests")
        nothing = spark.createDataFrame([], DAILY_SCHEMA)
        if before is None:
            before = now.limit(0)
            nothing.write.mode("overwrite").parquet(f"{path}/{PARTITION}=none")
        n, b = now.alias("n"), before.alias("b")
        differs = ~(F.col("n.digest").eqNullSafe(F.col("b.digest")) & F.col("n.rows").eqNullSafe(F.col("b.rows")))
        changed = stored(n.join(b, F.col("n.EVENT_DAY").eqNullSafe(F.col("b.EVENT_DAY")), "full").where(differs).select(
            F.coalesce("n.EVENT_DAY", "b.EVENT_DAY").alias("CHANGED_DAY"), F.col("n.rows").isNull().alias("gone")), "changed-days")
        days = {r.CHANGED_DAY: r.gone for r in changed.collect()}  # one row a day
        if days:
            counts = daily_activity(staging.join(changed, day.eqNullSafe(F.col("CHANGED_DAY")), "left_semi"))
            store.still_held()
            (counts.withColumn(PARTITION, F.coalesce(F.col("EVENT_DAY").cast("string"), F.lit("none"))).repartition(PARTITION)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION).parquet(path))
            for gone in (day for day, left in days.items() if left):
                nothing.write.mode("overwrite").parquet(f"{path}/{PARTITION}={gone or 'none'}")
            store.publish(f"{home}/digests", now)
        catalog.ensure_namespaces(spark, store.spec, store.root)
        catalog.point_table(spark, catalog.qualified(store.spec, "CURATED", DAILY), path, nothing.schema)
    return len(days)


def signup_conversion(spark: SparkSession, d: str) -> DataFrame:
    """How many of each month's signups per country went on to purchase, and after how many days on average."""
    return conversion(tables.read(spark, d, tables.STAGING_USER_EVENTS))


def conversion(events: DataFrame) -> DataFrame:
    """Signups by month and country: ``accounts``, ``purchasers`` among them, and ``mean_days`` from signup to first purchase.

    An account's first signup counts, and its first purchase from then on. Rows without ID or EVENT_DATE are ignored, and
    repeated rows change nothing. A busy account's purchases are cut to one a day before they meet at its ID; those of
    the signup's own day, where the hour matters, are found by ID and day.
    """
    dated = events.where("ID IS NOT NULL AND EVENT_DATE IS NOT NULL").withColumn("DAY", F.to_date("EVENT_DATE"))
    earliest = F.min(F.struct("EVENT_DATE", F.col("COUNTRY").isNull().alias("unknown"), "COUNTRY"))
    signups = stored(dated.where("EVENT_TYPE = 'signup'").groupBy("ID").agg(earliest.alias("s")).select(
        "ID", F.col("s.EVENT_DATE").alias("SIGNED_UP"), F.to_date("s.EVENT_DATE").alias("SIGNUP_DAY"), "s.COUNTRY"), "signups")
    bought = dated.where("EVENT_TYPE = 'purchase'").select("ID", "DAY", "EVENT_DATE")
    moments = signups.select("ID", F.col("SIGNUP_DAY").alias("DAY"), "SIGNED_UP")
    same_day = bought.join(moments, ["ID", "DAY"]).where("EVENT_DATE >= SIGNED_UP").select("ID", "EVENT_DATE")
    later = (bought.groupBy("ID", "DAY").agg(F.min("EVENT_DATE").alias("EVENT_DATE"))
             .join(signups.select("ID", "SIGNUP_DAY"), "ID").where("DAY > SIGNUP_DAY").select("ID", "EVENT_DATE"))
    first = same_day.union(later).groupBy("ID").agg(F.min("EVENT_DATE").alias("BOUGHT"))
    waited = F.sum(micros_between(F.col("SIGNED_UP"), F.col("BOUGHT")).cast("decimal(38,0)")).cast("double")
    return (signups.join(first, "ID", "left").groupBy(F.trunc("SIGNUP_DAY", "month").alias("signup_month"), "COUNTRY")
            .agg(F.count("*").alias("accounts"), F.count("BOUGHT").alias("purchasers"),
                 (waited / F.nullif(F.count("BOUGHT"), F.lit(0)) / 86_400_000_000).alias("mean_days")))


SIGNUP_CONVERSION_SQL = """
WITH signups AS (
  SELECT ID, EVENT_DATE AS signed_up, COUNTRY FROM staging_user_events
  WHERE EVENT_TYPE = 'signup' AND ID IS NOT NULL AND EVENT_DATE IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ID ORDER BY EVENT_DATE, COUNTRY NULLS LAST) = 1),
bought AS (
  SELECT s.ID, min(p.EVENT_DATE) AS bought_at FROM signups s JOIN staging_user_events p
  ON p.ID = s.ID AND p.EVENT_TYPE = 'purchase' AND p.EVENT_DATE >= s.signed_up GROUP BY s.ID)
SELECT CAST(date_trunc('month', signed_up) AS DATE) AS signup_month, COUNTRY, count(*) AS accounts, count(bought_at) AS purchasers,
       avg(epoch_us(bought_at) - epoch_us(signed_up)) / 86400000000 AS mean_days
FROM signups LEFT JOIN bought USING (ID) GROUP BY ALL
"""
