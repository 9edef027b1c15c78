"""Sales against stock and floor area, with each product's stock and each store's area counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.expressions import conform, month_start, quarter_start, ratio
from comptoir.sources.tables import load_tables


def category_stock_turnover(spark: SparkSession, source) -> DataFrame:
    """Monthly stock turnover per category and brand: cost of the live sales over the stock of the products sold.

    Lines are reduced to one row per product and month first, so a product's stock counts once however often it sells.
    """
    t = load_tables(spark, source)
    orders = t.order_cols("order_date", live=True).select("order_id", month_start("order_date").alias("sales_month"))
    sold = orders.join(t.lines.select("order_id", "product_id", "quantity"), "order_id").groupBy("product_id", "sales_month").agg(
        F.sum("quantity").alias("quantity"))
    products = t.dim("products", "product_id", "category_id", "brand", "cost", "stock_quantity")
    found = sold.join(products, "product_id").groupBy("category_id", "brand", "sales_month").agg(
        F.count("*").alias("products_sold"), F.coalesce(F.sum(F.col("quantity").cast("decimal(14,0)") * F.col("cost")), F.lit(0)).alias("total_cost"),
        F.coalesce(F.sum("stock_quantity"), F.lit(0)).alias("total_stock"))
    named = found.join(t.dim("categories", "category_id", F.col("name").alias("category_name")), "category_id")
    return conform(
        named.withColumn("inventory_turnover", ratio("total_cost", "total_stock")),
        "category_id bigint, category_name string, brand string, sales_month date, products_sold bigint, "
        "total_cost decimal(24,2), total_stock bigint, inventory_turnover double")


def store_floor_productivity(spark: SparkSession, source) -> DataFrame:
    """Quarterly revenue per square metre by store country, region and city.

    Orders are reduced to one row per store and quarter first, so a store's area counts once however many orders it has.
    Only live orders whose store and customer are on file take part.
    """
    t = load_tables(spark, source)
    orders = t.order_cols("customer_id", "store_id", "order_date", "total_amount", live=True)
    sold = orders.join(t.customers.select("customer_id"), "customer_id", "left_semi").groupBy(
        "store_id", quarter_start("order_date").alias("sales_quarter")).agg(F.sum("total_amount").alias("revenue"))
    found = sold.join(t.dim("stores", "store_id", "country", "region", "city", "surface_m2"), "store_id").groupBy(
        "country", "region", "city", "sales_quarter").agg(
        F.count("*").alias("stores"), F.sum("revenue").alias("total_revenue"),
        F.coalesce(F.sum("surface_m2"), F.lit(0)).alias("total_surface_m2"), F.avg("surface_m2").alias("avg_surface_m2"))
    return conform(
        found.withColumn("revenue_per_m2", ratio("total_revenue", "total_surface_m2")),
        "country string, region string, city string, sales_quarter date, stores bigint, total_revenue decimal(22,2), "
        "total_surface_m2 bigint, avg_surface_m2 double, revenue_per_m2 double")


# Reference SQL (DuckDB) for the tests.
CATEGORY_STOCK_TURNOVER_SQL = """
WITH sold AS (
  SELECT p.product_id, p.category_id, c.name AS category_name, p.brand, date_trunc('month', o.order_date)::DATE AS sales_month,
         p.stock_quantity, sum(l.quantity * p.cost) AS cost
  FROM (SELECT DISTINCT * FROM retail_orders WHERE status <> 'Cancelled') o JOIN (SELECT DISTINCT * FROM order_lines) l USING (order_id)
  JOIN products p USING (product_id) JOIN categories c ON c.category_id = p.category_id GROUP BY ALL)
SELECT category_id, category_name, brand, sales_month, count(*) AS products_sold, sum(cost) AS total_cost,
       coalesce(sum(stock_quantity), 0) AS total_stock, sum(cost)::DOUBLE / nullif(sum(stock_quantity), 0) AS inventory_turnover
FROM sold GROUP BY ALL
"""

STORE_FLOOR_PRODUCTIVITY_SQL = """
WITH sold AS (
  SELECT s.store_id, s.country, s.region, s.city, s.surface_m2, date_trunc('quarter', o.order_date)::DATE AS sales_quarter,
         sum(o.total_amount) AS revenue
  FROM (SELECT DISTINCT * FROM retail_orders WHERE status <> 'Cancelled') o JOIN stores s USING (store_id)
  WHERE o.customer_id IN (SELECT customer_id FROM customers) GROUP BY ALL)
SELECT country, region, city, sales_quarter, count(*) AS stores, sum(revenue) AS total_revenue,
       coalesce(sum(surface_m2), 0) AS total_surface_m2, avg(surface_m2) AS avg_surface_m2,
       sum(revenue)::DOUBLE / nullif(sum(surface_m2), 0) AS revenue_per_m2
FROM sold GROUP BY ALL
"""
