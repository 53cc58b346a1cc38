"""Handing out unassigned cases evenly.

Giving each case to the officer with the fewest open cases at that moment looks
like a loop over all cases. But the officers' turns are known beforehand: an
officer with n open cases takes a case at n, n + 1 and so on, and turns come in
the order of that number, then of names. So the case at the k-th place of the
triage order goes to the k-th turn, which is a join of two numberings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseworks.functions.columns import is_open, nonempty
from caseworks.operators.queue import triage_order
from caseworks.plans.ordering import number_rows, stable

_RUN = 1 << 16


def _turns(loads: DataFrame, cases: int) -> DataFrame:
    """The turns that ``cases`` further cases take: (officer, open_before).
    ``loads`` has each officer's open cases."""
    levels = loads.groupBy("open").agg(F.count("*").alias("officers"), F.sum("open").alias("held"))
    upto = Window.orderBy("open").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = levels.select("open", F.sum("officers").over(upto).alias("officers"), F.sum("held").over(upto).alias("held"))
    # Those who take part end at one level, reached when their cases add up.
    fills = levels.where(F.col("officers") * F.col("open") - F.col("held") < cases)
    top = fills.agg(F.max_by(F.ceil((F.col("held") + cases) / F.col("officers")), "open")).first()[0]
    if top is None:
        return loads.select("officer", F.col("open").alias("open_before")).limit(0)
    # In runs, so that no row holds all turns of a single officer.
    runs = loads.where(F.col("open") < top).select("officer", F.explode(F.sequence("open", F.lit(top - 1), F.lit(_RUN))).alias("_from"))
    last = F.least(F.col("_from") + _RUN - 1, F.lit(top - 1))
    return runs.repartition("officer", "_from").select("officer", F.explode(F.sequence("_from", last)).alias("open_before"))


def assign_officers(cases: DataFrame) -> DataFrame:
    """(id, officer, open_before) for every open case without an officer, most
    pressing first; ``open_before`` counts the officer's open cases just before
    it. Both are NULL when no case names an officer."""
    officer = nonempty(F.col("assigned_officer"))
    opened = is_open(F.col("status"))
    waiting = stable(triage_order(cases.where(opened & officer.isNull())).select("id", "position"))
    loads = stable(cases.where(officer.isNotNull()).groupBy(officer.alias("officer")).agg(F.count_if(opened).alias("open")))
    turns = number_rows(_turns(loads, waiting.count()), ["open_before", "officer"])
    return waiting.join(turns, "position", "left").select("id", "officer", "open_before")
