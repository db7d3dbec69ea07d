"""The raw API call log as typed, classified requests.

The operational application receives one HTTP call per change: ``POST /api/<entity>``
creates a row, ``PUT /api/<entity>/<id>`` replaces one, ``PATCH /api/orders/<id>`` patches
an order, ``DELETE /api/<entity>/<id>`` removes one and
``PUT /api/drivers/<id>/availability?is_available=...`` flips a driver's availability.
The log stores each call with its raw JSON body. Here the path is split into entity,
action and target id, and the body is parsed into a ``map<string,string>`` of field
texts, so that every change job can type-check its own fields with ``try_cast`` and
report wrong values instead of failing. Everything is column expressions: the log is
processed in parallel like any other table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from haulage.functions.fields import field, has_field, supplied  # re-exported for callers

#: Path entity names and the table each one changes.
ENTITY_TABLES = {
    "employees": "employees",
    "customers": "customers",
    "drivers": "drivers",
    "vehicles": "vehicles",
    "warehouses": "warehouses",
    "routes": "delivery_routes",
    "orders": "freight_orders",
    "shipments": "shipments",
    "deliveries": "deliveries",
}

CREATE, REPLACE, PATCH, DELETE, AVAILABILITY = "create", "replace", "patch", "delete", "availability"
BODY_ACTIONS = (CREATE, REPLACE, PATCH)

FIELDS_TYPE = T.MapType(T.StringType(), T.StringType())

#: Strict JSON: Spark's reader would otherwise accept single-quoted strings (a Python
#: dict printed as text) and NaN / Infinity, which no JSON client sends.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
               "allowUnquotedFieldNames": "false", "allowNumericLeadingZeros": "false"}

PARSED_COLUMNS = ("request_id", "received_at", "entity", "action", "target_id", "body_ok", "is_available")


def _action(method: Column, path: Column) -> Column:
    availability = path.rlike(r"^/api/drivers/[^/?]+/availability(\?|$)")
    return (F.when(method == "POST", CREATE)
            .when((method == "PUT") & availability, AVAILABILITY)
            .when(method == "PUT", REPLACE)
            .when(method == "PATCH", PATCH)
            .when(method == "DELETE", DELETE))


def classify(api: DataFrame) -> DataFrame:
    """Every call with ``entity``, ``action``, ``target_id``, ``fields`` (the body as a
    map of field texts, null when the body is not a JSON object), ``body_ok`` and
    ``is_available``. No rows are removed; repeated calls stay repeated."""
    path = F.col("path")
    method = F.upper(F.trim(F.col("method")))
    action = _action(method, path)
    target = F.regexp_extract(path, r"^/api/[^/?]+/([0-9]+)(/|\?|$)", 1)
    fields = F.from_json(F.col("body"), FIELDS_TYPE, STRICT_JSON)
    # from_json accepts trailing text after a closing brace; a usable body ends with it.
    is_object = fields.isNotNull() & F.rtrim(F.col("body")).endswith("}")
    flag = F.regexp_extract(path, r"[?&]is_available=([^&]*)", 1)
    return api.select(
        "request_id", "received_at", "method", "path", "body",
        F.regexp_extract(path, r"^/api/([^/?]+)", 1).alias("entity"),
        action.alias("action"),
        F.when((action != CREATE) & (target != ""), target.try_cast("bigint")).alias("target_id"),
        F.when(is_object, fields).alias("fields"),
        F.when(action.isin(*BODY_ACTIONS), is_object).otherwise(F.lit(True)).alias("body_ok"),
        F.when(action == AVAILABILITY,
               F.when(F.lower(flag) == "true", True).when(F.lower(flag) == "false", False)).alias("is_available"),
    )


def distinct_calls(api: DataFrame) -> DataFrame:
    """One row per request id: a call logged twice (identical rows) counts once."""
    return api.dropDuplicates(["request_id"])


def parse_api_requests(api: DataFrame) -> DataFrame:
    """Typed and classified requests, one per distinct request id."""
    return classify(distinct_calls(api)).select(*PARSED_COLUMNS)


def quarantined(api: DataFrame) -> DataFrame:
    """Distinct calls whose body is needed but unusable, with the raw text kept."""
    return (classify(distinct_calls(api)).where(~F.col("body_ok"))
            .select("request_id", "received_at", "method", "path", "body", "entity", "action", "target_id"))


def calls(api: DataFrame, entity: str | tuple[str, ...], action: str | tuple[str, ...]) -> DataFrame:
    """Distinct calls of the given entity (entities) and action (actions), classified.

    The filter on method and path runs before the de-duplication, so only the calls a
    job needs are shuffled by request id.
    """
    entities = (entity,) if isinstance(entity, str) else tuple(entity)
    actions = (action,) if isinstance(action, str) else tuple(action)
    prefilter = F.lit(False)
    for name in entities:
        prefilter = prefilter | F.col("path").startswith(f"/api/{name}")
    c = classify(distinct_calls(api.where(prefilter)))
    return c.where(F.col("entity").isin(*entities) & F.col("action").isin(*actions))


def parse_records(df: DataFrame, table: str, column: str = "body") -> DataFrame:
    """JSON object records (``column``, one per row) turned into typed rows of ``table``:
    every column of the table's schema, plus ``reasons`` -- ``bad_body`` when the text is
    not a JSON object, ``missing:<col>`` for an absent required column,
    ``bad_value:<col>`` for a value of the wrong type, ``too_long:<col>`` for text over
    its limit. Rows with reasons are refused by callers; other input columns are kept."""
    from haulage.functions.fields import Field, field_reasons, kind_of, typed
    from haulage.sources.schemas import SPECS

    spec = SPECS[table]
    fields = [Field(f.name, kind_of(f.dataType), f.name in spec.required, spec.max_length.get(f.name))
              for f in spec.schema.fields]
    parsed = F.from_json(F.col(column), FIELDS_TYPE, STRICT_JSON)
    ok = parsed.isNotNull() & F.rtrim(F.col(column)).endswith("}")
    with_fields = df.withColumn("fields", F.when(ok, parsed)).withColumn("_body_ok", ok)
    reasons = [F.when(~F.col("_body_ok"), F.lit("bad_body"))] + field_reasons(fields)
    return (with_fields.select(*[c for c in df.columns if c not in spec.columns],
                               *[typed(f.name, f.kind).cast(spec.schema[f.name].dataType).alias(f.name)
                                 for f in fields],
                               F.array_compact(F.array(*reasons)).alias("reasons")))


PARSE_API_REQUESTS_SQL = r"""
WITH c AS (
  SELECT DISTINCT request_id, received_at, upper(trim(method)) AS method, path, body FROM api_requests),
a AS (
  SELECT *, regexp_extract(path, '^/api/([^/?]+)', 1) AS entity,
         CASE WHEN method = 'POST' THEN 'create'
              WHEN method = 'PUT' AND regexp_matches(path, '^/api/drivers/[^/?]+/availability(\?|$)') THEN 'availability'
              WHEN method = 'PUT' THEN 'replace' WHEN method = 'PATCH' THEN 'patch'
              WHEN method = 'DELETE' THEN 'delete' END AS action
  FROM c)
SELECT request_id, received_at, entity, action,
       CASE WHEN action <> 'create' THEN TRY_CAST(NULLIF(regexp_extract(path, '^/api/[^/?]+/([0-9]+)(/|\?|$)', 1), '') AS BIGINT) END AS target_id,
       CASE WHEN action IN ('create', 'replace', 'patch')
            THEN coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) ELSE true END AS body_ok,
       CASE WHEN action = 'availability' THEN
            CASE lower(regexp_extract(path, '[?&]is_available=([^&]*)', 1)) WHEN 'true' THEN true WHEN 'false' THEN false END
       END AS is_available
FROM a
"""
