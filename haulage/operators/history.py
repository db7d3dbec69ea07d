"""The status event feed as history: which status everything had, and when.

Events arrive late and repeated. They are put in order by ``(ts, seq)``, and neighbours of
equal status form one period, so a history has no gaps and no two equal neighbours. One
shuffle on (entity, id) serves the check for unknown ids, the order and the periods.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, functions as F

from haulage.functions.labels import normalize_status, sql_normalize_status
from haulage.sources.tables import Tables

#: Entity names, with the event column that names one and the table that holds them.
ENTITIES = {"order": ("order_id", "freight_orders"), "shipment": ("shipment_id", "shipments"), "delivery": ("delivery_id", "deliveries")}


@dataclass
class History:
    """The periods, and the events that name nothing known."""

    periods: DataFrame
    rejects: DataFrame


def status_history(t: Tables) -> History:
    """Periods per order, shipment and delivery: ``period`` counts from 1, ``valid_to`` is the
    start of the next period (null for the last), ``events`` how many events a period holds."""
    entity = F.coalesce(*(F.when(F.col(key).isNotNull(), F.lit(name)) for name, (key, _) in ENTITIES.items()))
    events = (t.status_events.distinct()
              .select("seq", "ts", entity.alias("entity"), F.coalesce(*(key for key, _ in ENTITIES.values())).alias("id"),
                      normalize_status("status").alias("status")))
    known = None
    for name, (key, table) in ENTITIES.items():
        ids = t[table].select(F.lit(name).alias("entity"), F.col(key).alias("id"))
        known = ids if known is None else known.unionByName(ids)

    in_order = Window.partitionBy("entity", "id").orderBy("ts", "seq")
    before = F.lag(F.struct("status")).over(in_order)  # a struct, so that a missing status is not a missing event
    starts = before.isNull() | ~before["status"].eqNullSafe(F.col("status"))
    numbered = (events.join(known, ["entity", "id"], "left_semi")
                .withColumn("starts", starts.cast("int"))
                .withColumn("period", F.sum("starts").over(in_order).cast("int")))
    periods = numbered.groupBy("entity", "id", "period").agg(
        F.any_value("status").alias("status"), F.min("ts").alias("valid_from"), F.count(F.lit(1)).alias("events"))
    following = F.lead("valid_from").over(Window.partitionBy("entity", "id").orderBy("period"))
    return History(
        periods.select("entity", "id", "period", "status", "valid_from", following.alias("valid_to"), "events"),
        events.join(known, ["entity", "id"], "left_anti").select(
            "seq", "ts", "entity", "id", "status", F.array(F.lit("not_found")).alias("reasons")))


_EVENTS_SQL = " UNION ALL ".join(
    f"""SELECT DISTINCT '{name}' AS entity, {key} AS id, ts, seq, {sql_normalize_status("status")} AS status
        FROM status_events WHERE {key} IN (SELECT {key} FROM {table})""" for name, (key, table) in ENTITIES.items())

STATUS_HISTORY_SQL = f"""
WITH e AS ({_EVENTS_SQL}),
s AS (SELECT *, lag(status) OVER (PARTITION BY entity, id ORDER BY ts, seq) IS DISTINCT FROM status AS starts FROM e),
p AS (SELECT *, sum(starts::INT) OVER (PARTITION BY entity, id ORDER BY ts, seq) AS period FROM s)
SELECT entity, id, period::INT AS period, min(status) AS status, min(ts) AS valid_from,
       lead(min(ts)) OVER (PARTITION BY entity, id ORDER BY period) AS valid_to, count(*) AS events
FROM p GROUP BY entity, id, period
"""


def daily_status_flow(periods: DataFrame) -> DataFrame:
    """Per entity, day and status, the periods that began (``entered``) and ended
    (``left_status``) that day and those that went on after it (``at_end``).

    Every status an entity has appears on every day from its first to its last beginning.
    The periods are counted per day before anything else, so what follows grows with the
    days and statuses, not with the history."""
    def moves(time: str, entered: int) -> DataFrame:
        return periods.where(F.col(time).isNotNull()).groupBy("entity", F.to_date(time).alias("day"), "status").agg(
            F.count(F.lit(1)).alias("moves")).withColumn("entered", F.lit(entered))

    flow = (moves("valid_from", 1).unionByName(moves("valid_to", 0)).groupBy("entity", "day", "status").agg(
        F.sum(F.col("moves") * F.col("entered")).alias("entered"),
        F.sum(F.col("moves") * (1 - F.col("entered"))).alias("left_status")))
    days = periods.groupBy("entity").agg(F.to_date(F.min("valid_from")).alias("first"), F.to_date(F.max("valid_from")).alias("last"))
    calendar = (periods.select("entity", "status").distinct().join(days, "entity")
                .select("entity", F.explode(F.sequence("first", "last")).alias("day"), "status"))
    matched = [calendar[c].eqNullSafe(flow[c]) for c in ("entity", "day", "status")]
    filled = calendar.join(flow, matched, "left").select(
        calendar["entity"], calendar["day"], calendar["status"],
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("entered", "left_status")))
    so_far = Window.partitionBy("entity", "status").orderBy("day")
    return filled.withColumn("at_end", F.sum(F.col("entered") - F.col("left_status")).over(so_far))


DAILY_STATUS_FLOW_SQL = f"""
WITH h AS ({STATUS_HISTORY_SQL}),
d AS (SELECT entity, unnest(range(min(valid_from)::DATE, max(valid_from)::DATE + 1, INTERVAL 1 DAY))::DATE AS day FROM h GROUP BY entity),
c AS (SELECT * FROM d JOIN (SELECT DISTINCT entity, status FROM h) USING (entity)),
n AS (SELECT c.entity, c.day, c.status, count(*) FILTER (WHERE valid_from::DATE = day) AS entered,
             count(*) FILTER (WHERE valid_to::DATE = day) AS left_status,
             count(*) FILTER (WHERE valid_from::DATE <= day AND coalesce(valid_to::DATE > day, true)) AS at_end
      FROM c JOIN h ON h.entity = c.entity AND h.status = c.status GROUP BY ALL)
SELECT * FROM n
"""
