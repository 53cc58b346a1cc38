"""How long cases take to close, with open cases counted too, and what that
says about the cases that are due next.

A mean over closed cases leaves out those that take longest. The product-limit
estimate counts an open case for as long as it has been open: at each age, the
share that stays open is multiplied by the share of cases of at least that age
that did not close at it. Cases are summed per priority and day of age first,
so everything after that depends on the time span and not on their number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseworks import policy
from caseworks.functions.columns import MICROS_PER_DAY, is_open, micros_between, ts_lit


def _whole_days(later: Column, earlier: Column) -> Column:
    return F.call_function("div", micros_between(later, earlier), F.lit(MICROS_PER_DAY))


def closing_curve(cases: DataFrame, as_of=policy.AS_OF) -> DataFrame:
    """(priority, age_days, at_risk, closed, share_open) for each priority and
    each age in whole days at which a case closed."""
    as_of = ts_lit(as_of)
    closes = F.coalesce(F.col("closed_at") <= as_of, F.lit(False))
    age = F.greatest(_whole_days(F.when(closes, F.col("closed_at")).otherwise(as_of), F.col("created_at")), F.lit(0))
    ages = (
        cases.where(F.col("created_at") <= as_of)
        .groupBy("priority", age.cast("long").alias("age_days"))
        .agg(F.count("*").alias("cases"), F.count_if(closes).alias("closed"))
    )
    older = Window.partitionBy("priority").orderBy(F.desc("age_days")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    younger = Window.partitionBy("priority").orderBy("age_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        ages.withColumn("at_risk", F.sum("cases").over(older))
        .withColumn("share_open", F.product(1 - F.col("closed") / F.col("at_risk")).over(younger))
        .where("closed > 0")
        .select("priority", "age_days", "at_risk", "closed", "share_open")
    )


def breach_forecast(cases: DataFrame, as_of=policy.AS_OF) -> DataFrame:
    """Open cases not overdue yet, each with ``breach_risk``: the chance to be
    still open when due, given that it is open now."""
    at = ts_lit(as_of)
    due = cases.where((F.col("created_at") <= at) & is_open(F.col("status")) & (F.col("sla_due_date") >= at))
    due = due.withColumn("_now", _whole_days(at, F.col("created_at"))).withColumn("_then", _whole_days(F.col("sla_due_date"), F.col("created_at")))
    # The curve changes only at some ages; every age asked for takes over the last value.
    asked = due.select("priority", F.explode(F.array("_now", "_then")).alias("age_days")).distinct()
    known = closing_curve(cases, as_of).select("priority", "age_days", "share_open")
    ages = known.unionByName(asked, allowMissingColumns=True).groupBy("priority", "age_days").agg(F.max("share_open").alias("share"))
    upto = Window.partitionBy("priority").orderBy("age_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shares = ages.select("priority", "age_days", F.coalesce(F.last("share", ignorenulls=True).over(upto), F.lit(1.0)).alias("share"))
    for age in ("_now", "_then"):
        due = due.join(shares.toDF("priority", age, f"{age}_share"), ["priority", age])
    risk = F.when(F.col("_now_share") > 0, F.col("_then_share") / F.col("_now_share"))
    return due.select("id", "priority", "assigned_officer", "sla_due_date", risk.alias("breach_risk"))
