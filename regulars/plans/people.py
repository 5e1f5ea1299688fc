"""The people behind customer keys, and retention counted by person."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from regulars.operators import cohort as C
from regulars.operators.components import components
from regulars.plans.reports import retention_ltv_report
from regulars.session import pickle_by_value
from regulars.sources.sinks import output_dir, write_table
from regulars.sources.tables import StarTables, table_path
from regulars.spec import CohortSpec

# Two records are one person's when they agree in all columns of either: people move, and change their surname.
SAME_PERSON = (("givenname", "birthday", "countryfull", "surname"), ("givenname", "birthday", "countryfull", "city", "state"))
TYPED = ("givenname", "surname", "city", "state", "countryfull")
PERSONAL = ("customerkey", "birthday", *TYPED)


@F.pandas_udf(StringType())
def as_typed(texts: pd.Series) -> pd.Series:
    """A text for comparison: upper case, without accents and outer white space, in any script; NULL if nothing is left.

    Spark has no canonical decomposition of its own.
    """
    def plain(text: str) -> str:
        parts = unicodedata.normalize("NFD", text.upper())
        return "".join(c for c in parts if unicodedata.category(c) != "Mn").strip()

    return texts.map(lambda text: plain(text) or None if text else None)


def person_keys(accounts: DataFrame, folder: str) -> DataFrame:
    """customerkey and person_key, its person's smallest customerkey, of every account.

    ``accounts`` may hold several versions of a customerkey. Accounts that agree are each
    tied to the smallest of them, never to one another, and ties are followed through any
    number of accounts. Missing names, birthdays or places agree with nothing.
    """
    typed = write_table(accounts.select("customerkey", "birthday", *(as_typed(c).alias(c) for c in TYPED)), f"{folder}/typed")
    links = None
    for columns in SAME_PERSON:
        least = typed.dropna(subset=list(columns)).groupBy(*columns).agg(
            F.min("customerkey").alias("other"), F.max("customerkey").alias("last")).where("other < last")
        tied = typed.join(least, list(columns)).select(F.col("customerkey").alias("node"), "other")
        links = links.unionByName(tied) if links else tied
    found = components(links, f"{folder}/links").withColumnRenamed("node", "customerkey")
    return typed.select("customerkey").distinct().join(found, "customerkey", "left").select(
        "customerkey", F.coalesce("component", "customerkey").alias("person_key"))


def _accounts(spark: SparkSession, src: str) -> DataFrame:
    """Every version of all accounts, shoppers and others."""
    others = spark.read.parquet(table_path(src, "other_accounts"))
    return StarTables(spark, src).shoppers.select(*PERSONAL).unionByName(others.select(*PERSONAL))


def customer_identity_resolution(spark: SparkSession, src: str, dest: str | None = None) -> DataFrame:
    """The person behind every account, among shoppers and other accounts: the smallest of their customer keys."""
    out = output_dir(spark, "identities", dest)
    return write_table(person_keys(_accounts(spark, src), out), f"{out}/person_keys")


def retention_by_person(days: DataFrame, people: DataFrame, as_of=None) -> DataFrame:
    """Churned against retained, once by customerkey and once by the person_key that ``people`` gives it.

    ``days`` are purchase days; those of one person on one date are one order.
    """
    by_person = (days.join(people, "customerkey").groupBy(F.col("person_key").alias("customerkey"), "orderdate")
                 .agg(F.sum("revenue").alias("revenue")))
    spec, halves = CohortSpec(as_of=as_of), []
    for who, own in (("key", days), ("person", by_person)):
        report = retention_ltv_report(C.mature_cohort(C.customer_profile(own, spec.window_days), C.anchor_value(days), spec))
        halves.append(report.select(
            "customer_segment", F.col("total_customer_count").alias(f"{who}_customer_count"),
            F.col("customer_share_pct").alias(f"{who}_share_pct"), F.col("avg_ltv").alias(f"{who}_avg_ltv"),
            F.col("ltv_multiplier").alias(f"{who}_ltv_multiplier")))
    measures = ("customer_count", "share_pct", "avg_ltv", "ltv_multiplier")
    return halves[0].join(halves[1], "customer_segment", "full_outer").select(
        "customer_segment", *(f"{who}_{m}" for m in measures for who in ("key", "person"))).orderBy("customer_segment")


def person_level_retention(spark: SparkSession, src: str, as_of=None, dest: str | None = None) -> DataFrame:
    """The retention report by customer key beside the same by person, who may return under another key.

    The person of every buying customerkey is written to ``<dest>/people``.
    """
    out = output_dir(spark, "person_retention", dest)
    days = write_table(C.purchase_days(C.known_lines(StarTables(spark, src).order_lines, as_of)), f"{out}/days")
    known = person_keys(_accounts(spark, src), f"{out}/accounts")
    person = F.coalesce("person_key", "customerkey").alias("person_key")
    people = write_table(days.select("customerkey").distinct().join(known, "customerkey", "left").select("customerkey", person), f"{out}/people")
    return retention_by_person(days, people, as_of)


# Python workers get ``as_typed`` with the task, so they need no copy of the package.
pickle_by_value(__name__)
