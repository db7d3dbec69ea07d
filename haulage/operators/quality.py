"""Integrity and domain checks over a snapshot.

Parquet enforces none of the rules a relational schema would: required columns, key and
unique constraints, references, text lengths and decimal precision. Each check here
reports its violations as ``table_name, rule, column_name, key`` (``key`` is the row's
primary key), so the checks stack into one audit table.

Scale notes: repeated values are found with a grouped count (partial counts per task,
so a value held by a third of the rows is still counted in parallel); nulls are filtered
before any grouping, so the many rows with no e-mail never meet in one task. References
and parent keys are grouped together. Repeated and missing values are stored before the
rows holding them are looked up, so that Spark knows how few they are and sends them to
the rows instead of sorting all rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from haulage.functions.labels import (
    DELIVERY_STATUSES, ORDER_STATUSES, PRIORITIES, SHIPMENT_STATUSES, VEHICLE_TYPES,
    normalize_priority, normalize_status, sql_normalize_priority, sql_normalize_status,
)
from haulage.session import Scratch
from haulage.sources.schemas import ALL_SCHEMAS, OPERATIONAL, SPECS, TableSpec
from haulage.sources.tables import Tables

VIOLATION_COLUMNS = ("table_name", "rule", "column_name", "key")

REQUIRED, TOO_LONG, OUT_OF_RANGE, UNIQUE, FOREIGN_KEY, DOMAIN = (
    "required", "too_long", "out_of_range", "unique", "foreign_key", "domain")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _sql_tests(spec: TableSpec, rules: tuple[str, ...], actual: dict) -> list[tuple[str, str, str]]:
    """(rule, column, SQL condition) for the row-level rules of one table."""
    tests = []
    if REQUIRED in rules:
        tests += [(REQUIRED, c, f"`{c}` IS NULL") for c in spec.required]
    if TOO_LONG in rules:
        tests += [(TOO_LONG, c, f"char_length(`{c}`) > {n}") for c, n in spec.max_length.items()]
    if OUT_OF_RANGE in rules:
        tests += [(OUT_OF_RANGE, c, f"`{c}` IS NOT NULL AND try_cast(`{c}` AS decimal({d.precision},{d.scale})) IS NULL")
                  for c, d in spec.decimal_columns().items() if actual.get(c) != d]
    if DOMAIN in rules:
        for table, column, allowed, null_ok in DOMAINS:
            if table == spec.name:
                value = _sql_domain_value(column)
                nullable = f" OR `{column}` IS NULL" if null_ok else ""
                tests.append((DOMAIN, column, f"NOT coalesce({value} IN ({_sql_in(allowed)}){nullable}, false)"))
        if spec.name == "drivers":
            tests.append((DOMAIN, "rating", "rating IS NOT NULL AND (rating < 1 OR rating > 5)"))
    return tests


def row_rule_violations(df: DataFrame, spec: TableSpec,
                        rules: tuple[str, ...] = (REQUIRED, TOO_LONG, OUT_OF_RANGE, DOMAIN)) -> DataFrame:
    """Row-level rules of one table (required, length, precision, domain) in a single
    pass: each row yields one output row per rule it breaks. A column already stored
    with its declared decimal type cannot overflow it, so only columns whose actual type
    differs are range-checked."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    tests = _sql_tests(spec, rules, actual)
    if not tests:
        return df.sparkSession.createDataFrame([], "table_name string, rule string, column_name string, key bigint")
    cases = ", ".join(f"CASE WHEN {cond} THEN named_struct('rule', '{rule}', 'column_name', '{column}') END"
                      for rule, column, cond in tests)
    return (df.selectExpr(f"`{spec.key}` AS key", f"explode(array_compact(array({cases}))) AS v")
            .selectExpr(f"'{spec.name}' AS table_name", "v.rule", "v.column_name", "key"))


def check_required(t: Tables) -> DataFrame:
    """Nulls in required columns of the nine tables (empty text is not null)."""
    return _union([row_rule_violations(t[s.name], s, (REQUIRED,)) for s in OPERATIONAL])


def check_types(t: Tables) -> DataFrame:
    """Text longer than its column allows (in characters) and numbers that do not fit
    their decimal precision."""
    return _union([row_rule_violations(t[s.name], s, (TOO_LONG, OUT_OF_RANGE)) for s in OPERATIONAL])


def _stacked_values(t: Tables, columns_of) -> DataFrame:
    """``table_name, column_name, value (text), key`` for the chosen columns of every
    table, stacked so one shuffle serves them all."""
    parts = []
    for spec in OPERATIONAL:
        columns = columns_of(spec)
        if not columns:
            continue
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                          for c in columns])
        parts.append(t[spec.name].select(F.lit(spec.name).alias("table_name"), F.col(spec.key).alias("key"),
                                         F.explode(pairs).alias("p"))
                     .select("table_name", "p.column_name", "p.value", "key")
                     .where(F.col("value").isNotNull()))
    return _union(parts)


def check_unique(t: Tables) -> DataFrame:
    """Repeated primary keys and repeated values of unique columns (exact comparison;
    nulls never collide).

    Every key and unique column of all nine tables is stacked as ``(table, column,
    value)``; one grouped count finds the repeated values (partial counts per task keep
    a very common value cheap) and one semi join brings back the rows holding them."""
    stacked = _stacked_values(t, lambda spec: (spec.key, *spec.unique))
    repeated = (stacked.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1).drop("n"))
    repeated = Scratch(t.spark, "unique-values").written(repeated, "repeated")
    return (stacked.join(repeated, ["table_name", "column_name", "value"], "left_semi")
            .select("table_name", F.lit(UNIQUE).alias("rule"), "column_name", "key").distinct())


def absent_values(refs: DataFrame, keys: DataFrame) -> DataFrame:
    """The distinct ``parent, value`` of ``refs`` that ``keys`` does not hold. Both are
    grouped together: a value that very many rows name is one row per task from the start,
    and nothing is sorted."""
    return (refs.select("parent", "value", F.lit(False).alias("held"))
            .unionByName(keys.select("parent", "value", F.lit(True).alias("held")))
            .groupBy("parent", "value").agg(F.max("held").alias("held")).where(~F.col("held")).drop("held"))


def check_foreign_keys(t: Tables) -> DataFrame:
    """References to parent rows that do not exist (a null reference passes).

    All references of the nine tables are stacked as ``(parent, value)``, the values without
    a parent row are found first, and only the rows naming one are picked out afterwards."""
    refs = []
    for spec in OPERATIONAL:
        if spec.references:  # one pass over the table for all its references
            named = [F.struct(F.lit(column).alias("column_name"), F.lit(parent).alias("parent"), F.col(column).alias("value"))
                     for column, parent in spec.references]
            refs.append(t[spec.name].select(F.col(spec.key).alias("key"), F.explode(F.array(*named)).alias("ref"))
                        .where("ref.value IS NOT NULL")
                        .select(F.lit(spec.name).alias("table_name"), "ref.column_name", "ref.parent", "ref.value", "key"))
    parents = sorted({parent for spec in OPERATIONAL for _, parent in spec.references})
    keys = _union([t[p].select(F.lit(p).alias("parent"), F.col(SPECS[p].key).alias("value")) for p in parents])
    stacked = _union(refs)
    missing = Scratch(t.spark, "foreign-keys").written(absent_values(stacked, keys), "missing")
    return (stacked.join(missing, ["parent", "value"], "left_semi")
            .select("table_name", F.lit(FOREIGN_KEY).alias("rule"), "column_name", "key"))


#: Documented vocabularies per (table, column): allowed values, and whether null passes.
DOMAINS = (
    ("freight_orders", "status", ORDER_STATUSES, False),
    ("freight_orders", "priority", PRIORITIES, True),
    ("shipments", "status", SHIPMENT_STATUSES, False),
    ("deliveries", "status", DELIVERY_STATUSES, False),
    ("vehicles", "vehicle_type", VEHICLE_TYPES, False),
)


def _domain_offenders(t: Tables) -> DataFrame:
    """One row per offending row: table_name, column_name, value (text), key. Each table
    is read once, its domain tests written as one SQL expression."""
    parts = []
    for spec in OPERATIONAL:
        tests = []
        for table, column, allowed, null_ok in DOMAINS:
            if table == spec.name:
                value = _sql_domain_value(column)
                nullable = f" OR `{column}` IS NULL" if null_ok else ""
                tests.append((column, f"CAST({value} AS STRING)",
                              f"NOT coalesce({value} IN ({_sql_in(allowed)}){nullable}, false)"))
        if spec.name == "drivers":
            tests.append(("rating", "CAST(rating AS STRING)", "rating IS NOT NULL AND (rating < 1 OR rating > 5)"))
        if not tests:
            continue
        cases = ", ".join(f"CASE WHEN {cond} THEN named_struct('column_name', '{column}', 'value', {value}) END"
                          for column, value, cond in tests)
        parts.append(t[spec.name]
                     .selectExpr(f"`{spec.key}` AS key", f"explode(array_compact(array({cases}))) AS v")
                     .selectExpr(f"'{spec.name}' AS table_name", "v.column_name", "v.value", "key"))
    return _union(parts)


def check_domains(t: Tables) -> DataFrame:
    """Warnings, never rejections: values outside the documented vocabularies (after
    label normalization) and ratings outside 1.00-5.00, with how many rows hold each."""
    return (_domain_offenders(t).groupBy("table_name", "column_name", "value")
            .agg(F.count(F.lit(1)).alias("rows")))


def data_quality_audit(t: Tables) -> DataFrame:
    """All integrity rules and the domain warnings in one violation table; the row count
    is the sum of the parts. Row-level rules take one pass per table; keys and
    references are checked with one stacked shuffle each."""
    rows = _union([row_rule_violations(t[s.name], s) for s in OPERATIONAL])
    return _union([rows, check_unique(t), check_foreign_keys(t)])


#: Label columns of the operational tables.
LABEL_COLUMNS = (
    ("freight_orders", "status"), ("freight_orders", "priority"),
    ("shipments", "status"), ("deliveries", "status"),
)


def normalized_tables(t: Tables) -> dict[str, DataFrame]:
    """The three labelled tables with legacy labels replaced in place (same columns,
    same order); applying it twice changes nothing."""
    out = {}
    for table in ("freight_orders", "shipments", "deliveries"):
        df = t[table].withColumn("status", normalize_status("status"))
        if table == "freight_orders":
            df = df.withColumn("priority", normalize_priority("priority"))
        out[table] = df
    return out


def normalize_labels(t: Tables) -> DataFrame:
    """Per (table, column, stored value): the normalized value and how many rows hold it."""
    parts = []
    for table, column in LABEL_COLUMNS:
        parts.append(t[table].groupBy(F.col(column).alias("stored_value"))
                     .agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                             "stored_value",
                             (normalize_priority("stored_value") if column == "priority"
                              else normalize_status("stored_value")).alias("normalized_value"),
                             "rows"))
    return _union(parts)


def table_row_counts(t: Tables, names: tuple[str, ...] | None = None) -> DataFrame:
    """Rows held by each table (repeated rows included), also for an empty table."""
    names = names or tuple(ALL_SCHEMAS)
    return _union([t[name].agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(name).alias("table_name"), "row_count") for name in names])


def _sql_in(values) -> str:
    return ", ".join("'" + v + "'" for v in values)


CHECK_REQUIRED_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS table_name, 'required' AS rule, '{c}' AS column_name, {s.key} AS key "
    f"FROM {s.name} WHERE {c} IS NULL"
    for s in OPERATIONAL for c in s.required)

CHECK_TYPES_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{s.name}' AS table_name, 'too_long' AS rule, '{c}' AS column_name, {s.key} AS key "
     f"FROM {s.name} WHERE length({c}) > {n}"
     for s in OPERATIONAL for c, n in s.max_length.items()]
    + [f"SELECT '{s.name}', 'out_of_range', '{c}', {s.key} FROM {s.name} "
       f"WHERE {c} IS NOT NULL AND TRY_CAST({c} AS DECIMAL({d.precision},{d.scale})) IS NULL"
       for s in OPERATIONAL for c, d in s.decimal_columns().items()])

CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{s.name}' AS table_name, 'unique' AS rule, '{c}' AS column_name, {s.key} AS key "
    f"FROM {s.name} WHERE {c} IN (SELECT {c} FROM {s.name} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)"
    for s in OPERATIONAL for c in (s.key, *s.unique))

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS table_name, 'foreign_key' AS rule, '{c}' AS column_name, ch.{s.key} AS key "
    f"FROM {s.name} ch WHERE ch.{c} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {p} pa WHERE pa.{SPECS[p].key} = ch.{c})"
    for s in OPERATIONAL for c, p in s.references)


def _sql_domain_value(column: str) -> str:
    if column == "priority":
        return sql_normalize_priority(column)
    if column == "status":
        return sql_normalize_status(column)
    return column


_DOMAIN_OFFENDERS_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{table}' AS table_name, '{column}' AS column_name, {_sql_domain_value(column)} AS value, "
     f"{SPECS[table].key} AS key FROM {table} "
     f"WHERE NOT coalesce({_sql_domain_value(column)} IN ({_sql_in(allowed)})"
     f"{' OR ' + column + ' IS NULL' if null_ok else ''}, false)"
     for table, column, allowed, null_ok in DOMAINS]
    + ["SELECT 'drivers', 'rating', CAST(rating AS VARCHAR), driver_id FROM drivers "
       "WHERE rating IS NOT NULL AND (rating < 1 OR rating > 5)"])

CHECK_DOMAINS_SQL = f"""
SELECT table_name, column_name, value, CAST(count(*) AS BIGINT) AS rows
FROM ({_DOMAIN_OFFENDERS_SQL}) GROUP BY table_name, column_name, value
"""

DATA_QUALITY_AUDIT_SQL = f"""
{CHECK_REQUIRED_SQL}
UNION ALL
{CHECK_TYPES_SQL}
UNION ALL
{CHECK_UNIQUE_SQL}
UNION ALL
{CHECK_FOREIGN_KEYS_SQL}
UNION ALL
SELECT table_name, 'domain', column_name, key FROM ({_DOMAIN_OFFENDERS_SQL})
"""

NORMALIZE_LABELS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS stored_value, "
    f"{_sql_domain_value(column)} AS normalized_value, CAST(count(*) AS BIGINT) AS rows "
    f"FROM {table} GROUP BY {column}"
    for table, column in LABEL_COLUMNS)

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {name}" for name in ALL_SCHEMAS)
