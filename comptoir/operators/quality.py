"""Data-quality checks: keys, foreign keys, required columns, domains, widths, profile.

Parquet tables carry no constraints, so each rule is a job returning
``(table, rule, violations, ...)``. Each table is scanned once per check: all
of a table's rules are evaluated as conditional counts in a single aggregate.
The ``*_rows`` helpers return the offending rows on request.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.expressions import conform, one_row, ratio, strip
from comptoir.sources.schema import FOREIGN_KEYS, RETAIL_TABLES, domain_rules
from comptoir.sources.tables import load_tables

UNIQUE_RULES = [
    ("categories", "category_id", F.col),
    ("products", "product_id", F.col),
    ("stores", "store_id", F.col),
    ("customers", "customer_id", F.col),
    ("retail_orders", "order_id", F.col),
    ("order_lines", "order_item_id", F.col),
    ("customers", "email", F.col),
    ("customers", "email_normalized", lambda _: F.lower(strip("email"))),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_unique(spark: SparkSession, source) -> DataFrame:
    """Repeated values of the six primary keys and of the customer email (as stored and normalised).

    ``violations`` counts distinct non-null values seen in more than one row;
    ``rows_involved`` counts the rows carrying them. Each table is read once and
    its values are counted by one aggregation, whatever the number of its keys.
    """
    t = load_tables(spark, source)
    by_table: dict[str, list] = {}
    for table, rule, expr in UNIQUE_RULES:
        by_table.setdefault(table, []).append((rule, expr(rule)))
    frames = []
    for table, keys in by_table.items():
        if len(keys) == 1:
            values = t.raw(table).select(F.lit(keys[0][0]).alias("rule"), keys[0][1].alias("k"))
        else:
            named = [F.struct(F.lit(rule).alias("rule"), key.cast("string").alias("k")) for rule, key in keys]
            values = t.raw(table).select(F.inline(F.array(*named)))
        repeated = values.where(F.col("k").isNotNull()).groupBy("rule", "k").count().where(F.col("count") > 1)
        of_rule = {rule: F.when(F.col("rule") == rule, F.col("count")) for rule, _ in keys}
        totals = repeated.agg(*[F.count(n).alias(f"{r}_values") for r, n in of_rule.items()],
                              *[F.coalesce(F.sum(n), F.lit(0)).alias(f"{r}_rows") for r, n in of_rule.items()])
        stack = ", ".join(f"'{r}', `{r}_values`, `{r}_rows`" for r in of_rule)
        frames.append(
            totals.selectExpr(f"stack({len(keys)}, {stack}) as (rule, violations, rows_involved)").withColumn(
                "table_name", F.lit(table)
            )
        )
    return conform(_union(frames), "table_name string, rule string, violations bigint, rows_involved bigint")


def duplicate_key_rows(spark: SparkSession, source, table: str, rule: str) -> DataFrame:
    """The rows of ``table`` whose ``rule`` value occurs more than once."""
    t = load_tables(spark, source)
    expr = dict(((tb, r), e) for tb, r, e in UNIQUE_RULES)[(table, rule)]
    df = t.raw(table).withColumn("_k", expr(rule))
    rep = df.where(F.col("_k").isNotNull()).groupBy("_k").count().where(F.col("count") > 1).select("_k")
    return df.join(rep, "_k", "left_semi").drop("_k")


def check_foreign_keys(spark: SparkSession, source) -> DataFrame:
    """Rows whose non-null reference matches no key of the referenced table.

    References are counted per value first, so a value that many rows share is one row of the anti-join.
    """
    t = load_tables(spark, source)
    frames = []
    for table, column, ref_table, ref_col in FOREIGN_KEYS:
        keys = t.raw(ref_table).select(F.col(ref_col).alias("_ref"))
        vals = t.raw(table).select(F.col(column).alias("_v")).where(F.col("_v").isNotNull()).groupBy("_v").count()
        bad = vals.join(keys, vals["_v"] == keys["_ref"], "left_anti")
        frames.append(
            bad.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("violations"), F.count(F.lit(1)).alias("missing_keys")).select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "violations", "missing_keys"
            )
        )
    return conform(_union(frames), "table_name string, column_name string, violations bigint, missing_keys bigint")


def orphan_rows(spark: SparkSession, source, table: str, column: str) -> DataFrame:
    """The rows of ``table`` whose ``column`` references a missing key."""
    t = load_tables(spark, source)
    (ref_table, ref_col), = [(rt, rc) for tb, c, rt, rc in FOREIGN_KEYS if (tb, c) == (table, column)]
    keys = t.raw(ref_table).select(F.col(ref_col).alias("_ref")).distinct()
    df = t.raw(table)
    return df.where(F.col(column).isNotNull()).join(keys, F.col(column) == keys["_ref"], "left_anti")


def check_not_null(spark: SparkSession, source) -> DataFrame:
    """Null counts of every required column, one pass per table."""
    t = load_tables(spark, source)
    frames = []
    for spec in RETAIL_TABLES:
        counts = t.raw(spec.name).agg(
            *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in spec.required]
        )
        stack = ", ".join(f"'{c}', `{c}`" for c in spec.required)
        frames.append(
            counts.selectExpr(f"stack({len(spec.required)}, {stack}) as (column_name, violations)").select(
                F.lit(spec.name).alias("table_name"), "column_name", "violations"
            )
        )
    return conform(_union(frames), "table_name string, column_name string, violations bigint")


def check_domains(spark: SparkSession, source) -> DataFrame:
    """The twelve range and value-list checks; a null value passes. One pass per table."""
    t = load_tables(spark, source)
    by_table: dict[str, list] = {}
    for table, rule, pred in domain_rules():
        by_table.setdefault(table, []).append((rule, pred))
    frames = []
    for table, rules in by_table.items():
        counts = t.raw(table).agg(*[F.count(F.when(~pred, 1)).alias(rule) for rule, pred in rules])
        stack = ", ".join(f"'{r}', `{r}`" for r, _ in rules)
        frames.append(
            counts.selectExpr(f"stack({len(rules)}, {stack}) as (rule, violations)").select(
                F.lit(table).alias("table_name"), "rule", "violations"
            )
        )
    return conform(_union(frames), "table_name string, rule string, violations bigint")


def domain_violation_rows(spark: SparkSession, source, rule: str) -> DataFrame:
    """The rows failing one domain rule."""
    t = load_tables(spark, source)
    (table, pred), = [(tb, p) for tb, r, p in domain_rules() if r == rule]
    return t.raw(table).where(~pred)


def check_lengths(spark: SparkSession, source) -> DataFrame:
    """Text values longer than their declared width, in characters; one pass per table."""
    t = load_tables(spark, source)
    frames = []
    for spec in RETAIL_TABLES:
        if not spec.widths:
            continue
        cols = list(spec.widths.items())
        counts = t.raw(spec.name).agg(
            *[F.count(F.when(F.char_length(c) > w, 1)).alias(c) for c, w in cols]
        )
        stack = ", ".join(f"'{c}', {w}, `{c}`" for c, w in cols)
        frames.append(
            counts.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, max_length, violations)").select(
                F.lit(spec.name).alias("table_name"), "column_name", "max_length", "violations"
            )
        )
    return conform(_union(frames), "table_name string, column_name string, max_length int, violations bigint")


def dataset_profile(spark: SparkSession, source) -> DataFrame:
    """One-row profile: table sizes, revenue, average basket, buyers and activation rate."""
    t = load_tables(spark, source)
    sizes = [t.raw(n).agg(F.count(F.lit(1)).alias(n)) for n in ("categories", "products", "stores", "customers")]
    o = t.order_cols("customer_id", "total_amount")
    orders = o.agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue"))
    lines = t.raw("order_lines").agg(F.count_distinct("order_item_id").alias("lines"))
    buyers = (
        o.select("customer_id").distinct()
        .join(t.customers.select("customer_id"), "customer_id", "left_semi")
        .agg(F.count(F.lit(1)).alias("buyers"))
    )
    row = one_row(spark, *sizes, orders, lines, buyers)
    out = row.withColumn("avg_basket", ratio("revenue", "orders")).withColumn(
        "activation_rate", ratio("buyers", "customers") * 100
    )
    return conform(
        out,
        "categories bigint, products bigint, stores bigint, customers bigint, orders bigint, lines bigint, "
        "revenue decimal(22,2), avg_basket double, buyers bigint, activation_rate double",
    )


#: The five rule checks, in the order the nightly batch runs them.
CHECKS = {
    "check_unique": check_unique,
    "check_foreign_keys": check_foreign_keys,
    "check_not_null": check_not_null,
    "check_domains": check_domains,
    "check_lengths": check_lengths,
}


# Reference SQL (DuckDB) for the tests.
CHECK_UNIQUE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{r}' AS rule, count(*) AS violations, coalesce(sum(n), 0)::BIGINT AS rows_involved "
    f"FROM (SELECT {e} AS k, count(*) AS n FROM {t} WHERE {e} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"
    for t, r, e in [
        ("categories", "category_id", "category_id"), ("products", "product_id", "product_id"),
        ("stores", "store_id", "store_id"), ("customers", "customer_id", "customer_id"),
        ("retail_orders", "order_id", "order_id"), ("order_lines", "order_item_id", "order_item_id"),
        ("customers", "email", "email"), ("customers", "email_normalized", "lower(trim(email))"),
    ]
)

CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS violations, count(DISTINCT x.{c}) AS missing_keys "
    f"FROM {t} x WHERE x.{c} IS NOT NULL AND x.{c} NOT IN (SELECT {rc} FROM {rt} WHERE {rc} IS NOT NULL)"
    for t, c, rt, rc in FOREIGN_KEYS
)

CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{s.name}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {s.name}"
    for s in RETAIL_TABLES for c in s.required
)

CHECK_LENGTHS_SQL = " UNION ALL ".join(
    f"SELECT '{s.name}' AS table_name, '{c}' AS column_name, {w} AS max_length, "
    f"count(*) FILTER (WHERE length({c}) > {w}) AS violations FROM {s.name}"
    for s in RETAIL_TABLES for c, w in s.widths.items()
)

CHECK_DOMAINS_SQL = """
SELECT 'products' AS table_name, 'price_positive' AS rule, count(*) FILTER (WHERE NOT (price > 0)) AS violations FROM products
UNION ALL SELECT 'products', 'cost_positive', count(*) FILTER (WHERE NOT (cost > 0)) FROM products
UNION ALL SELECT 'stores', 'store_type_valid',
  count(*) FILTER (WHERE NOT (store_type IN ('Flagship', 'Standard', 'Outlet', 'Pop-up'))) FROM stores
UNION ALL SELECT 'stores', 'surface_positive', count(*) FILTER (WHERE NOT (surface_m2 > 0)) FROM stores
UNION ALL SELECT 'customers', 'segment_valid',
  count(*) FILTER (WHERE NOT (customer_segment IN ('Premium', 'Standard', 'Bronze'))) FROM customers
UNION ALL SELECT 'customers', 'gender_valid', count(*) FILTER (WHERE NOT (gender IN ('M', 'F', 'Non-binaire'))) FROM customers
UNION ALL SELECT 'retail_orders', 'status_valid',
  count(*) FILTER (WHERE NOT (status IN ('Pending', 'Processing', 'Shipped', 'Delivered', 'Cancelled'))) FROM retail_orders
UNION ALL SELECT 'retail_orders', 'payment_valid',
  count(*) FILTER (WHERE NOT (payment_method IN ('Credit Card', 'Debit Card', 'Cash', 'PayPal', 'Apple Pay'))) FROM retail_orders
UNION ALL SELECT 'retail_orders', 'total_non_negative', count(*) FILTER (WHERE NOT (total_amount >= 0)) FROM retail_orders
UNION ALL SELECT 'order_lines', 'quantity_positive', count(*) FILTER (WHERE NOT (quantity > 0)) FROM order_lines
UNION ALL SELECT 'order_lines', 'unit_price_positive', count(*) FILTER (WHERE NOT (unit_price > 0)) FROM order_lines
UNION ALL SELECT 'order_lines', 'discount_range',
  count(*) FILTER (WHERE NOT (discount_percent BETWEEN 0 AND 100)) FROM order_lines
"""

DATASET_PROFILE_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_orders)
SELECT (SELECT count(*) FROM categories) AS categories, (SELECT count(*) FROM products) AS products,
       (SELECT count(*) FROM stores) AS stores, (SELECT count(*) FROM customers) AS customers,
       (SELECT count(DISTINCT order_id) FROM o) AS orders, (SELECT count(DISTINCT order_item_id) FROM order_lines) AS lines,
       (SELECT sum(total_amount) FROM o) AS revenue,
       (SELECT sum(total_amount)::DOUBLE / count(DISTINCT order_id) FROM o) AS avg_basket,
       (SELECT count(DISTINCT o.customer_id) FROM o JOIN customers c ON c.customer_id = o.customer_id) AS buyers,
       (SELECT count(DISTINCT o.customer_id) FROM o JOIN customers c ON c.customer_id = o.customer_id)::DOUBLE
         / (SELECT count(*) FROM customers) * 100 AS activation_rate
"""
