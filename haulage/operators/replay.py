"""The whole API call log applied in arrival order.

Whether a call is accepted depends on the calls before it: its row and parents must exist
at that moment, its unique values must be free, and a customer with orders stays. New rows
are numbered by the accepted creates before them. Applying one call after another would
say so, but only on one machine.

Here all calls are judged at once, in rounds. A round takes the verdicts of the last one
for true, works out when every row that a call names began and ceased to exist and who
held which unique value when, and judges each call by what held just before it. A call
only looks at earlier ones, so each round settles at least the first call that is still
judged wrongly, and once a round changes no verdict they are those of a serial replay. The
number of rounds follows the longest chain of calls that decide on each other, not the
length of the log.

Only rows that calls name take part. Stored rows that no call touches count as numbers per
value. The tables themselves are read for those lookups and once more to write the result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from haulage.functions.fields import field_reasons, supplied, typed
from haulage.functions.labels import normalize_priority, normalize_status
from haulage.operators import changes, inserts
from haulage.sources import api as api_log
from haulage.sources.schemas import SPECS
from haulage.sources.tables import Tables

#: Tables whose rows a delete removes; employees and routes are switched off instead.
REMOVED = {"orders": "freight_orders", "shipments": "shipments", "customers": "customers"}
SWITCHED_OFF = ("employees", "routes")
#: Columns whose values only one row may hold at a time.
UNIQUE = (("employees", "email"), ("customers", "email"), ("vehicles", "license_plate"),
          ("drivers", "employee_id"), ("drivers", "license_number"))
#: The reference that keeps a customer from being deleted.
KEEPS_CUSTOMER = ("freight_orders", "customer_id")
#: Before every call.
STORED = -1

_HOLD = "struct<domain:string,value:string,asks:boolean,sets:boolean>"
_PARENT = "struct<column:string,parent:string,id:bigint>"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _form(calls: DataFrame, entity: str, action: str, values: dict[str, Column], reasons: list[Column],
          parents: tuple[tuple[str, str], ...] = (), partial: bool = False) -> DataFrame:
    """The calls of one kind with ``sets``, the columns that they set as text, and what
    they refer to and hold. A ``partial`` call only sets the columns that it gives."""
    table = api_log.ENTITY_TABLES[entity]
    pairs = [part for name, value in values.items() for part in (F.lit(name), value.cast("string"))]
    sets = F.create_map(*pairs) if pairs else F.create_map()
    sets = sets.cast("map<string,string>")
    if partial:
        sets = F.map_filter(sets, lambda _, value: value.isNotNull())
    removes = action == api_log.DELETE and entity in REMOVED
    holds = []
    for owner, column in (*UNIQUE, KEEPS_CUSTOMER):
        if owner == table and (removes or column in values):
            value = F.lit(None) if removes else F.col("sets")[column]
            asks = not removes and (owner, column) != KEEPS_CUSTOMER
            holds.append(F.struct(F.lit(f"{owner}.{column}"), value.cast("string"), F.lit(asks), F.lit(True)).cast(_HOLD))
    if removes and table == "customers":
        holds.append(F.struct(F.lit(".".join(KEEPS_CUSTOMER)), F.col("target_id").cast("string"), F.lit(True),
                              F.lit(False)).cast(_HOLD))
    named = [F.struct(F.lit(column), F.lit(parent), F.col("sets")[column].cast("bigint")).cast(_PARENT)
             for column, parent in parents]
    if action != api_log.CREATE:
        named.append(F.struct(F.lit(""), F.lit(table), F.col("target_id")).cast(_PARENT))
    return (calls.where((F.col("entity") == entity) & (F.col("action") == action))
            .withColumn("sets", sets).withColumn("static", F.array_compact(F.array(changes.body_reason(), *reasons)))
            .select("request_id", "received_at", "entity", "action", F.lit(table).alias("table"), "target_id", "sets", "static",
                    F.array(*holds).cast(f"array<{_HOLD}>").alias("holds"),
                    F.array(*named).cast(f"array<{_PARENT}>").alias("named")))


def _creates(calls: DataFrame, spec: inserts.InsertSpec) -> DataFrame:
    day, at = F.to_date("received_at"), F.col("received_at")
    values = {f.name: inserts._normalized(f.name, typed(f.name, f.kind)) for f in spec.fields}
    for name, default in spec.defaults.items():
        values[name] = F.coalesce(values[name], default(day, at)) if name in values else default(day, at)
    return _form(calls, spec.entity, api_log.CREATE, values, field_reasons(list(spec.fields)), spec.parents)


def _order_changes(calls: DataFrame) -> list[DataFrame]:
    def values(fields):
        labels = {"status": normalize_status, "priority": normalize_priority}
        return {f.name: labels.get(f.name, lambda value: value)(typed(f.name, f.kind)) for f in fields}

    patch = changes.PATCH_FIELDS
    given = {name: F.when(supplied(name), value) for name, value in values(patch).items()}
    wrong = [F.when(supplied(f.name) & typed(f.name, f.kind).isNull(), F.lit(f"bad_value:{f.name}")) for f in patch]
    nothing = ~reduce(lambda a, b: a | b, [F.coalesce(supplied(f.name), F.lit(False)) for f in patch])
    return [
        _form(calls, "orders", api_log.REPLACE, values(changes.ORDER_REPLACE_FIELDS),
              field_reasons(changes.ORDER_REPLACE_FIELDS, False),
              (("customer_id", "customers"), ("warehouse_id", "warehouses"))),
        _form(calls, "orders", api_log.PATCH, given,
              [F.when(F.col("body_ok") & nothing, F.lit("empty_patch")), *wrong], partial=True)]


def read_calls(api: DataFrame) -> DataFrame:
    """Every distinct call with what it sets, names and holds, and with the reasons against
    it that do not depend on other calls (``static``). Calls of an unknown kind and calls
    without a request id, which have no place in the order, have such a reason too."""
    calls = api_log.classify(api_log.distinct_calls(api)).checkpoint()
    ordered = calls.where(F.col("request_id").isNotNull())
    forms = [_creates(ordered, spec) for spec in inserts.INSERT_SPECS.values()] + _order_changes(ordered)
    known = [(entity, api_log.CREATE) for entity in inserts.INSERT_SPECS]
    known += [("orders", api_log.REPLACE), ("orders", api_log.PATCH), ("drivers", api_log.AVAILABILITY)]
    for entity, (_, _, fields, _, flag) in changes.REPLACE_FORMS.items():
        values = {f.name: typed(f.name, f.kind) for f in fields}
        values[flag] = F.coalesce(values[flag], F.lit(True))
        forms.append(_form(ordered, entity, api_log.REPLACE, values, field_reasons(fields)))
        known.append((entity, api_log.REPLACE))
    forms.append(_form(ordered, "drivers", api_log.AVAILABILITY, {"is_available": F.col("is_available")},
                       [F.when(F.col("is_available").isNull(), F.lit("bad_value:is_available"))]))
    for entity in (*SWITCHED_OFF, *REMOVED):
        values = {"is_active": F.lit(False)} if entity in SWITCHED_OFF else {}
        forms.append(_form(ordered, entity, api_log.DELETE, values, []))
        known.append((entity, api_log.DELETE))
    usable = reduce(lambda a, b: a | b, [(F.col("entity") == e) & (F.col("action") == a) for e, a in known])
    other = calls.where(F.col("request_id").isNull() | ~F.coalesce(usable, F.lit(False))).select(
        "request_id", "received_at", "entity", "action", F.lit(None).cast("string").alias("table"), "target_id",
        F.create_map().cast("map<string,string>").alias("sets"),
        F.array(F.when(F.col("request_id").isNull(), "missing:request_id").otherwise("unknown_call")).alias("static"),
        F.array().cast(f"array<{_HOLD}>").alias("holds"), F.array().cast(f"array<{_PARENT}>").alias("named"))
    return _union([*forms, other])


def _stored_rows(t: Tables, calls: DataFrame) -> DataFrame:
    """The stored rows that calls name: (table, id, up), ``up`` the order of a shipment."""
    named = calls.select(F.inline("named")).select("parent", "id").where("id is not null").distinct()
    found = []
    for table in api_log.ENTITY_TABLES.values():
        up = F.col("order_id") if table == "shipments" else F.lit(None).cast("bigint")
        rows = t[table].select(F.col(SPECS[table].key).alias("id"), up.alias("up"))
        found.append(rows.join(named.where(F.col("parent") == table).select("id"), "id", "left_semi")
                     .groupBy("id").agg(F.min("up").alias("up")).select(F.lit(table).alias("table"), "id", "up"))
    return _union(found)


def _stored_values(t: Tables, calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Who holds the values that calls ask for: (domain, owner, value) for rows that calls
    change or delete, and for all others only their number (domain, value, delta)."""
    single, counted = [], []
    asked = calls.select(F.inline("holds")).where("asks and value is not null").select("domain", "value").distinct()
    for table, column in (*UNIQUE, KEEPS_CUSTOMER):
        domain = f"{table}.{column}"
        touched = calls.where((F.col("table") == table) & F.col("action").isin(api_log.REPLACE, api_log.DELETE)).select(
            F.col("target_id").alias("owner")).where("owner is not null").distinct()
        rows = t[table].select(F.col(SPECS[table].key).alias("owner"), F.col(column).cast("string").alias("value"))
        single.append(rows.join(touched, "owner", "left_semi").select(F.lit(domain).alias("domain"), "owner", "value"))
        wanted = asked.where(F.col("domain") == domain).select("value")
        counted.append(rows.join(wanted, "value", "left_semi").join(touched, "owner", "left_anti").groupBy("value")
                       .agg(F.count(F.lit(1)).alias("delta")).select(F.lit(domain).alias("domain"), "value", "delta"))
    return _union(single), _union(counted)


def _numbered(calls: DataFrame, last_ids: DataFrame, width: int) -> DataFrame:
    """Adds ``row_id``: the row that a call is about. Accepted creates get consecutive ids
    per table in arrival order, counted by stretches of the log, so that no task sees all."""
    creates = calls.where((F.col("action") == api_log.CREATE) & F.col("ok")).select(
        "table", "request_id", F.floor(F.col("request_id") / width).alias("stretch"))
    before = Window.partitionBy("table").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = creates.groupBy("table", "stretch").count().withColumn(
        "start", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    rank = F.row_number().over(Window.partitionBy("table", "stretch").orderBy("request_id"))
    new = creates.withColumn("rank", rank).join(starts, ["table", "stretch"]).join(F.broadcast(last_ids), "table").select(
        "request_id", (F.col("last_id") + F.col("start") + F.col("rank")).alias("new_id"))
    return calls.join(new, "request_id", "left").withColumn("row_id", F.coalesce("new_id", "target_id")).drop("new_id")


def _deaths(calls: DataFrame) -> DataFrame:
    return calls.where(F.col("ok") & (F.col("action") == api_log.DELETE) & F.col("table").isin(*REMOVED.values())).groupBy(
        "table", F.col("row_id").alias("id")).agg(F.min("request_id").alias("died"))


def _missing(calls: DataFrame, stored: DataFrame) -> DataFrame:
    """Reasons against calls that name a row which does not exist just before them."""
    born = calls.where(F.col("ok") & (F.col("action") == api_log.CREATE)).select(
        "table", F.col("row_id").alias("id"),
        F.when(F.col("table") == "shipments", F.col("sets")["order_id"].cast("bigint")).alias("up"),
        F.col("request_id").alias("born"))
    deaths = _deaths(calls)
    with_order = deaths.where(F.col("table") == "freight_orders").select(F.col("id").alias("up"), F.col("died").alias("swept"))
    lives = (stored.withColumn("born", F.lit(STORED).cast("bigint")).unionByName(born)
             .join(deaths, ["table", "id"], "left").join(with_order, "up", "left")
             .select(F.col("table").alias("parent"), "id", "born", F.least("died", "swept").alias("died")))
    named = calls.select("request_id", F.inline("named")).where("id is not null or column = ''")
    there = "born is not null and born < request_id and (died is null or died >= request_id)"
    return named.join(lives, ["parent", "id"], "left").where(f"not ({there})").select("request_id", F.when(
        F.col("column") == "", "not_found").otherwise(F.concat(F.lit("unknown_parent:"), "column")).alias("reason"))


def _taken(calls: DataFrame, single: DataFrame, counted: DataFrame) -> DataFrame:
    """Reasons against calls that need a value which another row holds just before them."""
    owner = F.coalesce("row_id", -F.col("request_id") - 2)  # a refused create has no row
    events = calls.select(F.col("request_id").alias("at"), owner.alias("owner"), "ok", F.inline("holds")).withColumn(
        "owner", F.when(F.col("sets"), F.col("owner")).otherwise(-F.col("at") - 2))
    events = events.unionByName(single.select(
        F.lit(STORED).cast("bigint").alias("at"), "owner", F.lit(True).alias("ok"), "domain", "value",
        F.lit(False).alias("asks"), F.lit(True).alias("sets")))
    earlier = Window.partitionBy("domain", "owner").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    events = events.withColumn("had", F.last(F.when(F.col("ok") & F.col("sets"), F.struct("value")), True).over(earlier)["value"])
    steps = events.select("domain", "at", F.expr("""inline(filter(array(
        named_struct('value', had, 'delta', if(ok and sets, -1L, 0L), 'own', cast(null as bigint)),
        named_struct('value', value, 'delta', if(ok and sets, 1L, 0L), 'own', if(asks, if(had <=> value, 1L, 0L), null))),
        x -> x.value is not null and (x.delta <> 0 or x.own is not null)))"""))
    asked = steps.where("own is not null").select("domain", "value").distinct()
    steps = steps.join(asked, ["domain", "value"], "left_semi").unionByName(counted.select(
        "domain", F.lit(STORED).cast("bigint").alias("at"), "value", "delta", F.lit(None).cast("bigint").alias("own")))
    before = Window.partitionBy("domain", "value").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    held = steps.withColumn("held", F.coalesce(F.sum("delta").over(before), F.lit(0)))
    return held.where("own is not null and held > own").select(F.col("at").alias("request_id"), F.when(
        F.col("domain") == ".".join(KEEPS_CUSTOMER), "restricted:customer_id").otherwise(
        F.concat(F.lit("duplicate:"), F.substring_index("domain", ".", -1))).alias("reason"))


def judged(t: Tables) -> DataFrame:
    """Every call with ``ok``, ``reasons`` and ``row_id``, as a serial replay would judge it."""
    calls = read_calls(t.api_requests).withColumn("ok", F.size("static") == 0).withColumn("reasons", F.col("static")).checkpoint()
    stored = _stored_rows(t, calls).checkpoint()
    single, counted = (part.checkpoint() for part in _stored_values(t, calls))
    last_ids = _union([t[table].agg(F.coalesce(F.max(SPECS[table].key), F.lit(0)).alias("last_id")).select(
        F.lit(table).alias("table"), "last_id") for table in api_log.ENTITY_TABLES.values()]).checkpoint()
    width = max(1, (calls.agg(F.max("request_id")).first()[0] or 0) >> 12)
    while True:
        calls = _numbered(calls, last_ids, width).checkpoint()
        against = _missing(calls, stored).unionByName(_taken(calls, single, counted)).groupBy("request_id").agg(
            F.sort_array(F.collect_set("reason")).alias("found"))
        again = calls.withColumnRenamed("ok", "was").drop("reasons").join(against, "request_id", "left").withColumn(
            "reasons", F.concat("static", F.coalesce("found", F.array().cast("array<string>")))).drop("found").withColumn(
            "ok", F.size("reasons") == 0).checkpoint()
        settled = again.where("ok <> was").isEmpty()
        calls = again.drop("was")
        if settled:
            return calls
        calls = calls.drop("row_id")


def _changed(stored: DataFrame, table: str, accepted: DataFrame) -> DataFrame:
    """A stored table with the accepted calls applied: per column the last call that sets it."""
    spec, entity_calls = SPECS[table], accepted.where((F.col("table") == table) & (F.col("action") != api_log.DELETE)
                                                      | (F.col("table") == table) & F.col("entity").isin(*SWITCHED_OFF))
    created = F.col("action") == api_log.CREATE
    number = next((s for s in inserts.INSERT_SPECS.values() if s.table == table)).number_column
    latest = []
    for f in spec.schema.fields:
        if f.name == spec.key:
            continue
        value, sets = F.col("sets")[f.name].cast(f.dataType), F.map_contains_key("sets", f.name)
        if f.name == number:
            value, sets = F.col("row_id").cast(f.dataType), created
        elif f.name == "created_at":
            value, sets = F.col("received_at").cast(f.dataType), created
        elif f.name == "updated_at":
            value, sets = F.col("received_at").cast(f.dataType), created | (F.col("entity") == "orders")
        latest.append(F.max_by(F.struct(value.alias("v")), F.when(sets, F.col("request_id"))).alias(f"_{f.name}"))
    rows = entity_calls.groupBy(F.col("row_id").alias(spec.key)).agg(F.max(created).alias("_created"), *latest)
    columns = [f.name for f in spec.schema.fields if f.name != spec.key]
    kept = stored.join(rows.where("not _created"), spec.key, "left").select(*[
        F.when(F.col(f"_{c}").isNotNull(), F.col(f"_{c}.v")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
        for c in stored.columns])
    return kept.unionByName(rows.where("_created").select(spec.key, *[F.col(f"_{c}.v").alias(c) for c in columns]))


def replay(t: Tables) -> tuple[dict[str, DataFrame], DataFrame]:
    """The tables that the log changes, in their next state, and every call as judged.

    A deleted order takes its shipments along, a deleted shipment its deliveries. A key that
    is stored twice counts as one row; calls change or remove both."""
    calls = judged(t)
    accepted = calls.where("ok")
    touched = {row["table"] for row in accepted.select("table").distinct().collect()}
    after = {table: _changed(t[table], table, accepted) for table in touched}
    gone = {table: _deaths(calls).where(F.col("table") == table).select("id") for table in REMOVED.values()}
    if not touched.intersection(REMOVED.values()):
        return after, calls

    def without(table: str, column: str, ids: DataFrame) -> None:
        after[table] = after.get(table, t[table]).join(ids.withColumnRenamed("id", column), column, "left_anti").select(
            *t[table].columns)

    shipments = after.get("shipments", t.shipments)
    swept = shipments.join(gone["freight_orders"].withColumnRenamed("id", "order_id"), "order_id", "left_semi").select(
        F.col("shipment_id").alias("id")).unionByName(gone["shipments"]).distinct().checkpoint()
    without("customers", "customer_id", gone["customers"])
    without("freight_orders", "order_id", gone["freight_orders"])
    without("shipments", "shipment_id", swept)
    without("deliveries", "shipment_id", swept)
    return after, calls
