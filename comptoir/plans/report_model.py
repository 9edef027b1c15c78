"""The report model: a catalogue of measures and the relationships along which filters reach them.

A filter on a table narrows that table and every table that refers to it, directly or through others, and no table it
refers to itself. A measure is computed on its own table, so a filter that doesn't reach the table leaves it at its
grand total, and no measure is inflated by a join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.expressions import attach_row, conform, ratio, ratio_or_zero
from comptoir.sources.tables import Tables, load_tables

#: Each table and those that refer to it; filters flow this way only.
RELATIONSHIPS = {
    "calendar": ["retail_orders"], "stores": ["retail_orders"], "customers": ["retail_orders"],
    "retail_orders": ["order_lines"], "categories": ["products"], "products": ["order_lines"], "order_lines": [],
}
#: What reports group and filter by, and the table it belongs to.
DIMENSIONS = {"year": "calendar", "store_region": "stores", "customer_segment": "customers", "category": "categories"}
#: The sums that measures are made of, by the table whose rows they add up.
SUMS = {
    "order_lines": ["total_revenue", "units_sold", "prices", "priced_lines", "cost"],
    "retail_orders": ["total_orders", "total_customers"],
    "products": ["product_count"],
    "stores": ["store_count", "surface"],
}
COLUMNS = (
    "dimension string, value string, total_revenue decimal(22,2), total_orders bigint, average_order_value double, "
    "total_customers bigint, units_sold bigint, product_count bigint, avg_unit_price double, profit_margin double, "
    "customer_lifetime_value double, store_count bigint, revenue_per_store double, revenue_per_sqm double")


def derived_measures() -> dict[str, Column]:
    """Measures worked out from the sums, whatever they are grouped by."""
    return {
        "average_order_value": ratio_or_zero("total_revenue", "total_orders"),
        "avg_unit_price": ratio("prices", "priced_lines"),
        "profit_margin": ratio_or_zero(F.col("total_revenue") - F.col("cost"), "total_revenue"),
        "customer_lifetime_value": 2 * ratio_or_zero("total_revenue", "total_customers"),
        "revenue_per_store": ratio_or_zero("total_revenue", "store_count"),
        "revenue_per_sqm": ratio_or_zero("total_revenue", "surface"),
    }


def reaches(table: str, other: str) -> bool:
    """Whether a filter on ``table`` narrows ``other``."""
    return table == other or any(reaches(t, other) for t in RELATIONSHIPS[table])


def _dimensions_of(table: str) -> list[str]:
    return [name for name, owner in DIMENSIONS.items() if reaches(owner, table)]


def _with_dimensions(t: Tables, where: dict[str, object]) -> dict[str, DataFrame]:
    """The four measured tables, each with the dimensions that reach it as columns, narrowed by the filters that do."""
    costs = F.coalesce("cost", F.lit(0))
    stores = t.stores.select("store_id", F.col("region").alias("store_region"), "surface_m2")
    categories = t.categories.select("category_id", F.col("name").alias("category"))
    products = t.products.select("product_id", "category_id", costs.alias("cost")).join(F.broadcast(categories) if t.is_small("categories") else categories, "category_id", "left")
    orders = t.order_cols("customer_id", "store_id", "order_date").withColumn("year", F.year("order_date").cast("string"))
    small = lambda rows, name: F.broadcast(rows) if t.is_small(name) else rows
    orders = orders.join(small(stores.drop("surface_m2"), "stores"), "store_id", "left")
    segments = t.customers.select("customer_id", F.col("customer_segment"))
    orders = orders.join(segments, "customer_id", "left").select("order_id", "customer_id", "year", "store_region", "customer_segment")
    lines = t.lines.select("order_id", "product_id", "quantity", "unit_price", "line_total")
    lines = lines.join(orders.drop("customer_id"), "order_id", "left").join(small(products.drop("category_id"), "products"), "product_id", "left")
    found = {"stores": stores, "products": products, "retail_orders": orders, "order_lines": lines}
    for table in found:
        for name in set(where).intersection(_dimensions_of(table)):
            found[table] = found[table].where(F.col(name) == F.lit(str(where[name])))
    return found


def _per_value(rows: DataFrame, table: str, keys: list[str], sums: list[Column]) -> DataFrame:
    """(dimension, value, sums): once for each dimension that reaches the table, and for all rows as dimension null."""
    groups = [F.struct(F.lit(n).alias("dimension"), F.col(n).cast("string").alias("value")) for n in _dimensions_of(table)]
    groups.append(F.struct(F.lit(None).cast("string").alias("dimension"), F.lit(None).cast("string").alias("value")))
    return rows.select("*", F.inline(F.array(*groups))).groupBy("dimension", "value", *keys).agg(*sums)


def report_measures(spark: SparkSession, source, **where) -> DataFrame:
    """The headline measures for each year, store region, customer segment and category on file.

    ``where`` filters by dimensions: ``year=2025, store_region="Bretagne"``. Values are text; null is a value of its own,
    under which rows without a match count as well. Empty sums and zero divisors give 0, an average of nothing is null.
    """
    if unknown := where.keys() - DIMENSIONS.keys():
        raise ValueError(f"unknown dimensions {sorted(unknown)}; use {sorted(DIMENSIONS)}")
    where = {name: value for name, value in where.items() if value is not None}
    t = load_tables(spark, source)
    tables = _with_dimensions(t, where)
    # Lines and orders are reduced to one row for each combination of values (and customer) before they are regrouped.
    lines = tables["order_lines"].groupBy(*_dimensions_of("order_lines")).agg(
        F.sum("line_total").alias("total_revenue"), F.sum("quantity").alias("units_sold"), F.sum("unit_price").alias("prices"),
        F.count("unit_price").alias("priced_lines"), F.sum(F.col("quantity").cast("decimal(10,0)") * F.col("cost")).alias("cost"))
    orders = tables["retail_orders"].groupBy("customer_id", *_dimensions_of("retail_orders")).agg(F.count("*").alias("orders"))
    buyers = _per_value(orders, "retail_orders", ["customer_id"], [F.sum("orders").alias("orders")])
    parts = [
        _per_value(lines, "order_lines", [], [F.sum(c).alias(c) for c in SUMS["order_lines"]]),
        buyers.groupBy("dimension", "value").agg(F.sum("orders").alias("total_orders"), F.count("customer_id").alias("total_customers")),
        _per_value(tables["products"], "products", [], [F.count_distinct("product_id").alias("product_count")]),
        _per_value(tables["stores"], "stores", [], [F.count("*").alias("store_count"), F.sum("surface_m2").alias("surface")]),
        # Values on file that no row of the tables above has.
        t.customers.select(F.lit("customer_segment").alias("dimension"), F.col("customer_segment").alias("value")).distinct(),
        t.categories.select(F.lit("category").alias("dimension"), F.col("name").alias("value")).distinct(),
    ]
    every = [name for names in SUMS.values() for name in names]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("dimension", "value").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in every))
    total = rows.where("dimension is null").select(*(F.col(c).alias(f"all_{c}") for c in every))
    rows = attach_row(rows.where("dimension is not null"), total)
    for name, value in where.items():
        rows = rows.where((F.col("dimension") != name) | (F.col("value") == F.lit(str(value))))
    for table, names in SUMS.items():
        reached = F.col("dimension").isin(_dimensions_of(table))
        rows = rows.withColumns({c: F.when(reached, F.col(c)).otherwise(F.col(f"all_{c}")) for c in names})
    return conform(rows.withColumns(derived_measures()), COLUMNS)


# Reference SQL (DuckDB) for the tests: each dimension by itself, with the totals it doesn't reach.
_GROUPED = """
SELECT '{name}' AS dimension, v.value, coalesce(l.revenue, 0) AS total_revenue, {orders} AS total_orders,
       coalesce(l.revenue::DOUBLE / nullif({orders}, 0), 0) AS average_order_value, {customers} AS total_customers,
       coalesce(l.units, 0) AS units_sold, {products} AS product_count, l.price AS avg_unit_price,
       coalesce((l.revenue - l.cost)::DOUBLE / nullif(l.revenue, 0), 0) AS profit_margin,
       coalesce(2 * l.revenue::DOUBLE / nullif({customers}, 0), 0) AS customer_lifetime_value, {stores} AS store_count,
       coalesce(l.revenue::DOUBLE / nullif({stores}, 0), 0) AS revenue_per_store,
       coalesce(l.revenue::DOUBLE / nullif({surface}, 0), 0) AS revenue_per_sqm
FROM (SELECT DISTINCT {name} AS value FROM o WHERE '{name}' <> 'category' UNION SELECT {name} FROM l UNION {values}) v
LEFT JOIN (SELECT {name} AS value, sum(line_total) AS revenue, sum(quantity) AS units, avg(unit_price) AS price,
                  sum(quantity * cost) AS cost FROM l GROUP BY 1) l ON l.value IS NOT DISTINCT FROM v.value
"""
_O = "(SELECT {what} FROM o {where})"


def _grouped(name: str, values: str) -> str:
    where = "" if name == "category" else f"WHERE o.{name} IS NOT DISTINCT FROM v.value"
    store = "WHERE region IS NOT DISTINCT FROM v.value" if name == "store_region" else ""
    product = "WHERE category IS NOT DISTINCT FROM v.value" if name == "category" else ""
    return _GROUPED.format(
        name=name, values=values, orders=_O.format(what="count(*)", where=where), customers=_O.format(what="count(DISTINCT customer_id)", where=where),
        products=f"(SELECT count(*) FROM p {product})", stores=f"(SELECT count(*) FROM stores {store})",
        surface=f"(SELECT coalesce(sum(surface_m2), 0) FROM stores {store})")


REPORT_MEASURES_SQL = """
WITH p AS (SELECT p.product_id, coalesce(p.cost, 0) AS cost, c.name AS category FROM products p LEFT JOIN categories c USING (category_id)),
o AS (SELECT o.order_id, o.customer_id, year(o.order_date)::VARCHAR AS year, s.region AS store_region, c.customer_segment, NULL::VARCHAR AS category
      FROM (SELECT DISTINCT * FROM retail_orders) o LEFT JOIN stores s USING (store_id) LEFT JOIN customers c ON c.customer_id = o.customer_id),
l AS (SELECT l.*, round(l.quantity * l.unit_price * (100 - l.discount_percent) * 0.01, 2) AS line_total, o.year, o.store_region,
             o.customer_segment, p.category, coalesce(p.cost, 0) AS cost
      FROM (SELECT DISTINCT * FROM order_lines) l LEFT JOIN o USING (order_id) LEFT JOIN p USING (product_id))
""" + " UNION ALL ".join([
    _grouped("year", "SELECT year FROM o"), _grouped("store_region", "SELECT region FROM stores"),
    _grouped("customer_segment", "SELECT customer_segment FROM customers"),
    _grouped("category", "SELECT name FROM categories UNION SELECT category FROM p")])
