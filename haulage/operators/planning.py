"""Planning: order demand forecast and city-to-city route planning.

``demand_forecast`` fits a least-squares trend to the monthly order count and revenue of
every warehouse and of the whole business, treating months without orders as zero, and
extends it ``horizon`` months past the last month with orders. The fit needs only five
sums per series (n, sum x, sum x^2, sum y, sum xy); the sums over the calendar are
closed-form and the sums over observed months are one grouped aggregate, so no series is
ever collected or expanded month by month.

``plan_routes`` finds, for every pair of cities connected through the active route
network, the shortest chain of routes by distance. Paths grow one leg per round by
joining the current frontier to the route edges; only pairs whose distance improved stay
in the frontier, so the rounds end after at most the longest shortest path. Each round is
checkpointed to keep the plan from growing. Expected leg hours come from the shipments
actually run on a route (mean departure-to-arrival time), or the route's planned
duration when it has none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from haulage.functions.numeric import elapsed_micros
from haulage.sources.tables import Tables


def _month_index(col: F.Column) -> F.Column:
    return F.year(col) * 12 + F.month(col) - 1


def demand_forecast(t: Tables, horizon: int = 3, until: F.Column | None = None) -> DataFrame:
    """Forecast order count and revenue per month for ``horizon`` months after the last
    month with orders, per warehouse (``warehouse_id``) and overall (``warehouse_id``
    null). ``until`` (a date) limits the history used for fitting, for back-testing."""
    orders = t.freight_orders.select("warehouse_id", "order_date", "cost")
    if until is not None:
        orders = orders.where(F.col("order_date") <= until)
    monthly = (orders.groupBy("warehouse_id", _month_index(F.col("order_date")).alias("m"))
               .agg(F.count(F.lit(1)).alias("n"), F.sum("cost").cast("double").alias("rev")))
    overall = monthly.groupBy("m").agg(F.sum("n").alias("n"), F.sum("rev").alias("rev")).withColumn(
        "warehouse_id", F.lit(None).cast("bigint"))
    series = monthly.unionByName(overall)
    # One calendar for every series: first to last month with any order.
    calendar = orders.agg(F.min(_month_index(F.col("order_date"))).alias("m0"),
                          F.max(_month_index(F.col("order_date"))).alias("m1"))
    sums = (series.crossJoin(F.broadcast(calendar))
            .withColumn("x", (F.col("m") - F.col("m0")).cast("double"))
            .groupBy("warehouse_id", "m0", "m1")
            .agg(F.sum("n").cast("double").alias("sy_n"), F.sum(F.col("x") * F.col("n")).alias("sxy_n"),
                 F.sum("rev").alias("sy_r"), F.sum(F.col("x") * F.col("rev")).alias("sxy_r")))
    k = (F.col("m1") - F.col("m0") + 1).cast("double")
    sx = k * (k - 1) / 2
    sxx = (k - 1) * k * (2 * k - 1) / 6
    denom = k * sxx - sx * sx

    def fit(sy: str, sxy: str):
        slope = F.when(denom != 0, (k * F.col(sxy) - sx * F.col(sy)) / denom).otherwise(F.lit(0.0))
        return slope, (F.col(sy) - slope * sx) / k

    slope_n, icpt_n = fit("sy_n", "sxy_n")
    slope_r, icpt_r = fit("sy_r", "sxy_r")
    fitted = sums.select("warehouse_id", "m0", "m1", k.alias("months_fitted"),
                         slope_n.alias("a_n"), icpt_n.alias("b_n"), slope_r.alias("a_r"), icpt_r.alias("b_r"))
    ahead = fitted.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    x = (F.col("m1") - F.col("m0") + F.col("step")).cast("double")
    target = F.col("m1") + F.col("step")
    return ahead.select(
        "warehouse_id",
        F.make_date((target / 12).cast("int"), (target % 12 + 1).cast("int"), F.lit(1)).alias("month"),
        F.greatest(F.lit(0.0), F.col("b_n") + F.col("a_n") * x).alias("order_count_forecast"),
        F.greatest(F.lit(0.0), F.col("b_r") + F.col("a_r") * x).cast("decimal(20,2)").alias("revenue_forecast"),
        F.col("months_fitted").cast("int").alias("months_fitted"))


def route_edges(t: Tables) -> DataFrame:
    """Active routes as directed city-to-city edges with distance and expected hours
    (the shortest route per city pair)."""
    observed = (t.shipments
                .where(F.col("departure_time").isNotNull() & F.col("actual_arrival_time").isNotNull())
                .select("route_id", elapsed_micros("departure_time", "actual_arrival_time").alias("us"))
                .where(F.col("us") > 0)
                .groupBy("route_id").agg((F.avg("us") / 3_600_000_000).cast("double").alias("observed_hours")))
    routes = (t.delivery_routes.where(F.coalesce(F.col("is_active"), F.lit(True)))
              .join(observed, "route_id", "left")
              .select(F.col("start_location").alias("src"), F.col("end_location").alias("dst"),
                      F.col("distance_km").cast("double").alias("km"),
                      F.coalesce("observed_hours", F.col("estimated_duration_hours").cast("double")).alias("hours"),
                      "route_id")
              .where(F.col("src") != F.col("dst")))
    best = F.min_by(F.struct("hours", "route_id"), F.struct("km", "route_id"))
    return (routes.groupBy("src", "dst")
            .agg(F.min("km").alias("km"), best.alias("_b"))
            .select("src", "dst", "km", F.col("_b.hours").alias("hours"), F.col("_b.route_id").alias("route_id")))


def plan_routes(t: Tables) -> DataFrame:
    """Shortest route chain by distance between every connected pair of cities:
    ``from_city, to_city, legs, total_km, total_hours, path, route_ids``.

    Chains grow by a leg a round until no pair gets a shorter one; distances are positive,
    so that ends after as many rounds as the longest shortest chain has legs."""
    edges = route_edges(t).checkpoint()
    best = edges.select("src", "dst", "km", "hours", F.lit(1).alias("legs"),
                        F.array("src", "dst").alias("path"), F.array("route_id").alias("route_ids"))
    best = best.checkpoint()
    frontier = best
    step = edges.select(F.col("src").alias("via"), F.col("dst").alias("next"), F.col("km").alias("leg_km"),
                        F.col("hours").alias("leg_hours"), F.col("route_id").alias("leg_route"))
    while True:
        grown = (frontier.join(step, frontier.dst == step.via, "inner")
                 .where((F.col("next") != F.col("src")) & ~F.array_contains("path", F.col("next")))
                 .select("src", F.col("next").alias("dst"), (F.col("km") + F.col("leg_km")).alias("km"),
                         (F.col("hours") + F.col("leg_hours")).alias("hours"), (F.col("legs") + 1).alias("legs"),
                         F.concat("path", F.array("next")).alias("path"),
                         F.concat("route_ids", F.array("leg_route")).alias("route_ids")))
        cheapest = (grown.groupBy("src", "dst")
                    .agg(F.min_by(F.struct("km", "hours", "legs", "path", "route_ids"),
                                  F.struct("km", "legs", "path")).alias("_c"))
                    .select("src", "dst", "_c.*"))
        known = best.select("src", "dst", F.col("km").alias("_known"))
        improved = (cheapest.join(known, ["src", "dst"], "left")
                    .where(F.col("_known").isNull() | (F.col("km") < F.col("_known"))).drop("_known")).checkpoint()
        if improved.isEmpty():
            break
        best = (best.join(improved.select("src", "dst"), ["src", "dst"], "left_anti")
                .unionByName(improved)).checkpoint()
        frontier = improved
    return best.select(F.col("src").alias("from_city"), F.col("dst").alias("to_city"), "legs",
                       F.round("km", 2).alias("total_km"), F.round("hours", 2).alias("total_hours"),
                       F.array_join("path", " -> ").alias("path"), "route_ids")
