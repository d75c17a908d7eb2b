"""Periods in which something was used far more than usual."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DOUBLED = math.log(2)


def bursts(uses: DataFrame, days: DataFrame, key: str) -> DataFrame:
    """The best split of each ``key``'s days into calm and busy ones: one row per busy run.

    ``uses`` has ``key``, ``day`` and ``posts``, the uses of that day; ``days`` has all
    posts of every day.  A day is expected to have its share of the uses.  A busy
    day gains ``posts * ln 2 - expected``, the evidence for twice the usual rate,
    and each run costs the logarithm of the number of days.

    A run begins and ends with a day that has uses, since others only cost.
    So each key carries no more than those days, in order; the cost of the days
    between follows from running totals.  Days are as many as the calendar has.
    """
    every = Window.partitionBy()
    calendar = days.select(
        "day",
        F.col("posts").alias("_all"),
        F.sum("posts").over(Window.orderBy("day")).alias("_through"),
        F.sum("posts").over(every).alias("_total"),
        F.count(F.lit(1)).over(every).alias("_days"),
    )
    day = F.struct("day", "posts", (F.col("_through") - F.col("_all")).alias("before"), F.col("_through").alias("through"))
    by_key = uses.where(F.col("posts") > 0).join(calendar, "day").groupBy(key).agg(
        F.sort_array(F.collect_list(day)).alias("_uses"),
        (F.sum("posts") / F.first("_total")).alias("_share"),
        F.log(F.first("_days")).alias("_price"),
    )
    run = F.explode(_busy_runs(F.col("_uses"), F.col("_share"), F.col("_price"))).alias("_run")
    expected = (F.col("_run.through") - F.col("_run.before")) * F.col("_share")
    return by_key.select(key, "_share", run).select(
        key, F.col("_run.first_day"), F.col("_run.last_day"), F.col("_run.posts"), expected.alias("expected")
    )


def _busy_runs(uses: Column, share: Column, price: Column) -> Column:
    """The best set of runs over ``uses``, found in one pass.

    The pass keeps two totals: ``calm``, the best one so far, and ``busy``, the best
    one whose last run includes the last day seen.
    """
    run = "struct<first_day:date,last_day:date,posts:bigint,before:bigint,through:bigint>"
    runs = f"array<{run}>"
    none, no_run = F.array().cast(runs), F.lit(None).cast(run)
    start = F.struct(F.struct(F.lit(0.0), none), F.struct(F.lit(-math.inf), none, no_run)).cast(
        f"struct<calm:struct<total:double,runs:{runs}>,busy:struct<total:double,runs:{runs},run:{run}>>"
    )

    def step(state: Column, day: Column) -> Column:
        calm, busy = state["calm"], state["busy"]
        last = busy["run"]
        gain = day["posts"] * DOUBLED
        longer = busy["total"] + gain - share * (day["through"] - last["through"])
        fresh = calm["total"] - price + gain - share * (day["through"] - day["before"])
        extended = F.struct(last["first_day"], day["day"], last["posts"] + day["posts"], last["before"], day["through"])
        opened = F.struct(day["day"], day["day"], day["posts"], day["before"], day["through"])
        now = F.when(longer > fresh, F.struct(longer.alias("total"), busy["runs"].alias("runs"), extended.cast(run).alias("run")))
        now = now.otherwise(F.struct(fresh.alias("total"), calm["runs"].alias("runs"), opened.cast(run).alias("run")))

        def settle(busy_now: Column) -> Column:
            closed = F.struct(busy_now["total"].alias("total"), F.concat(busy_now["runs"], F.array(busy_now["run"])).alias("runs"))
            best = F.when(busy_now["total"] > calm["total"], closed).otherwise(calm)
            return F.struct(best.alias("calm"), busy_now.alias("busy"))

        return F.transform(F.array(now), settle)[0]

    return F.aggregate(uses, start, step, lambda state: state["calm"]["runs"])
