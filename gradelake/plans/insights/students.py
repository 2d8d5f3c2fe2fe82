"""Reports on the student population."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelake.functions.times import utc_date
from gradelake.operators.components import component_roots
from gradelake.operators.joins import join_lookup

PLACEHOLDER_EMAIL = "unknown@campus.example"
_DAYS_PER_WEEK = 7
# A HyperLogLog sketch with 2 ** 14 buckets has a standard error below one percent.
_SKETCH_BITS = 14


def active_students(sessions: DataFrame) -> DataFrame:
    """Estimate distinct students per login date and per trailing week.

    Sessions are scanned once to build daily sketches, which are unioned for the weekly counts.
    """
    daily_sketches = (
        sessions.dropna(subset=["start_time", "student_id"])
        .groupBy(utc_date("start_time").alias("day"))
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("student_id", _SKETCH_BITS).alias("sketch"),
        )
    )
    is_same_day = F.col("age") == 0
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(_DAYS_PER_WEEK - 1)))
        )
        .groupBy(F.date_add("day", "age").alias("activity_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("n"))).alias("sessions"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "daily_students"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("weekly_students"),
        )
        .filter("sessions IS NOT NULL")
    )


def _normalize_email(email: Column) -> Column:
    return F.translate(F.trim(email), ascii_uppercase, ascii_lowercase)


def find_linked_accounts(
    history: DataFrame, placeholder_email: str = PLACEHOLDER_EMAIL
) -> DataFrame:
    """Group accounts into connected components by emails shared at any point in their history.

    ``person_id`` is the component's lowest student id. Each account is linked to the lowest id
    with the same email, rather than pairwise, to limit the edge count for widely shared emails.
    """
    email = F.col("email")
    student_emails = history.select(
        "student_id", _normalize_email(email).alias("email")
    ).filter((email != "") & (email != _normalize_email(F.lit(placeholder_email))))
    shared_emails = (
        student_emails.groupBy("email")
        .agg(F.min("student_id").alias("lowest"), F.max("student_id").alias("highest"))
        .filter("lowest != highest")
    )
    edges = join_lookup(
        student_emails.distinct(), shared_emails, ["email"], spread_by=["student_id"]
    )
    roots = component_roots(edges.select("student_id", "lowest")).toDF(
        "student_id", "person_id"
    )

    component_sizes = roots.groupBy("person_id").agg(
        (F.count("*") + 1).alias("accounts")
    )
    members = join_lookup(
        roots, component_sizes, ["person_id"], spread_by=["student_id"]
    )
    linked_accounts = members.unionByName(
        component_sizes.withColumn("student_id", F.col("person_id"))
    )
    return (
        history.select("student_id")
        .distinct()
        .join(linked_accounts, "student_id", "left")
        .selectExpr(
            "student_id",
            "coalesce(person_id, student_id) AS person_id",
            "coalesce(accounts, 1) AS accounts",
        )
    )
