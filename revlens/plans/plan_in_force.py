"""The plan and revenue that an account held on the day of a support ticket."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import money, zero_money
from ..functions.predicates import breached, is_paid, tier_rank
from ..tables import Tables, distinct_tickets


def plan_in_force(subs: DataFrame, asked: DataFrame) -> DataFrame:
    """Per (``account_id``, ``day``) of ``asked`` with paid subscriptions in force: their number, MRR and top tier.

    Starts and ends are summed to one change per account, tier and day. The
    asked days join them in time order, and each takes the running total up to
    it. An account's rows are thus bounded by its days and tiers, however many
    subscriptions or tickets it has, and no subscription meets a ticket.
    """
    held = subs.where(is_paid() & F.col("account_id").isNotNull() & F.col("start_date").isNotNull())
    held = held.where(F.col("end_date").isNull() | (F.col("end_date") > F.col("start_date")))
    begins = F.struct(F.col("start_date").alias("day"), F.lit(1).alias("n"), F.col("mrr_amount").alias("mrr"))
    ends = F.struct(F.col("end_date").alias("day"), F.lit(-1).alias("n"), (-F.col("mrr_amount")).alias("mrr"))
    changes = (
        held.select("account_id", "plan_tier", F.inline(F.array(begins, ends))).where("day IS NOT NULL")
        .groupBy("account_id", "plan_tier", "day").agg(F.sum("n").alias("n"), F.sum("mrr").alias("mrr"))
    )
    tiers = held.select("account_id", "plan_tier").distinct()
    questions = asked.join(tiers, "account_id").select("account_id", "plan_tier", "day", F.lit(True).alias("asked"))
    so_far = Window.partitionBy("account_id", "plan_tier").orderBy("day")
    state = changes.unionByName(questions, allowMissingColumns=True).select(
        "account_id", "plan_tier", "day", "asked", F.sum("n").over(so_far).alias("n"), F.sum("mrr").over(so_far).alias("mrr")
    )
    return state.where(F.col("asked") & (F.col("n") > 0)).groupBy("account_id", "day").agg(
        F.sum("n").alias("subscriptions"), money(F.sum("mrr")).alias("mrr"),
        F.max(F.struct(tier_rank().alias("rank"), F.col("plan_tier").alias("tier")))["tier"].alias("top_tier"),
    )


def tickets_with_plan_in_force(t: Tables) -> DataFrame:
    """Each ticket with what its account paid for on the day it was submitted; later plan changes don't alter it.

    A subscription that starts that day counts, one that ends that day doesn't.
    """
    day = F.to_date("submitted_at")
    asked = t.support_tickets.select("account_id", day.alias("day")).where("account_id IS NOT NULL AND day IS NOT NULL").distinct()
    held = plan_in_force(t.subscriptions, asked).withColumnRenamed("day", "ticket_date")
    tickets = distinct_tickets(t.support_tickets.withColumn("ticket_date", day), "account_id", "ticket_date", "priority", "resolution_time_hours")
    return tickets.join(held, ["account_id", "ticket_date"], "left").select(
        "ticket_id", "account_id", "ticket_date", "priority",
        F.coalesce("subscriptions", F.lit(0)).cast("bigint").alias("subscriptions"),
        F.coalesce("mrr", zero_money()).alias("mrr"), "top_tier", breached().alias("breached"),
    )
