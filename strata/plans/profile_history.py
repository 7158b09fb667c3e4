"""The history of account profiles, and purchases joined with the profile in force at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata import datasets, tables
from strata.operators.dedup import first_per_key
from strata.plans import catalog
from strata.plans.load_jobs import ingest_for

HISTORY = "USER_PROFILES_HISTORY"
PURCHASES = "PURCHASES_WITH_PROFILE"


def purchases_with_profile(spark: SparkSession, d: str) -> DataFrame:
    """Load the profiles, publish their history, and replace the curated table of purchases with profiles."""
    ing = ingest_for(spark, d, "profile-history", datasets.user_profiles(), with_state=False)
    store = ing.store
    catalog.ensure_namespaces(spark, store.spec, store.root)
    ing.create_raw()
    ing.run()
    history = _publish(store, HISTORY, versions(store.raw()))
    purchases = tables.read(spark, d, tables.STAGING_USER_EVENTS).where("EVENT_TYPE = 'purchase'") \
        .select("ID", "EVENT_DATE", "AMOUNT", "CURRENCY")
    return _publish(store, PURCHASES, with_version(purchases, history))


def _publish(store, name: str, rows: DataFrame) -> DataFrame:
    path = store.publish(store.subset_dir(name), rows)
    table = catalog.qualified(store.spec, "CURATED", name)
    catalog.point_table(store.spark, table, path)
    return store.spark.table(table)


def versions(profiles: DataFrame) -> DataFrame:
    """Every version of every profile, with its start and its end (exclusive; NULL for the last).

    Records without ID or UPDATED_AT are no versions. Of records equal in both, the first by file and record counts.
    """
    dated = profiles.where(F.col("ID").isNotNull() & F.col("UPDATED_AT").isNotNull())
    one = first_per_key(dated, ["ID", "UPDATED_AT"], [F.col("__FILE_NAME"), F.col("__FILE_ROW_NUMBER")])
    until = F.lead("UPDATED_AT").over(Window.partitionBy("ID").orderBy("UPDATED_AT"))
    return one.select("ID", F.col("PLAN").alias("PROFILE_PLAN"), F.col("COUNTRY").alias("PROFILE_COUNTRY"),
                      F.col("UPDATED_AT").alias("VALID_FROM"), until.alias("VALID_TO"))


def with_version(purchases: DataFrame, history: DataFrame) -> DataFrame:
    """Each purchase with the version of its account's profile that held at EVENT_DATE, or NULLs.

    Versions are first matched to the months in which an account bought anything, so that a purchase is
    compared only with the versions of its month, and a busy account is spread by month. Its purchases
    are the outer side of the join, which adaptive execution splits where a month is still too large.
    """
    month = F.date_trunc("month", "EVENT_DATE").cast("timestamp_ntz")
    bought = purchases.withColumn("__month", month)
    months = bought.select("ID", "__month").where("ID IS NOT NULL AND __month IS NOT NULL").distinct()
    overlaps = (F.col("VALID_FROM") < F.col("__month") + F.expr("INTERVAL 1 MONTH")) \
        & (F.col("VALID_TO").isNull() | (F.col("VALID_TO") > F.col("__month")))
    by_month = months.join(history, "ID").where(overlaps)
    p, v = bought.alias("p"), by_month.alias("v")
    holds = (F.col("p.ID") == F.col("v.ID")) & (F.col("p.__month") == F.col("v.__month")) \
        & (F.col("p.EVENT_DATE") >= F.col("v.VALID_FROM")) \
        & (F.col("v.VALID_TO").isNull() | (F.col("p.EVENT_DATE") < F.col("v.VALID_TO")))
    return p.join(v, holds, "left").select(*[F.col(f"p.`{c}`") for c in purchases.columns], "v.PROFILE_PLAN",
                                           "v.PROFILE_COUNTRY", F.col("v.VALID_FROM").alias("PROFILE_UPDATED_AT"))
