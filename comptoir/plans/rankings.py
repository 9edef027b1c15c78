"""Ranked reports and the customer brief, also callable from SQL.

Rankings aggregate on ids, take the top rows with a sort-and-limit (a
``TakeOrderedAndProject``) and number only those rows, so no window ever runs
over the whole input. Ties break on the lower id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.functions.expressions import attach_row, conform, full_name, mean, one_row, tier_label
from comptoir.sources.tables import Tables, load_tables

#: Spend tiers of the top-customer report (strict bounds) and their advice.
CUSTOMER_TIERS = [(10_000, "VIP_PREMIUM"), (5_000, "VIP_GOLD"), (2_000, "CLIENT_FIDELE")]
CUSTOMER_ADVICE = {
    "VIP_PREMIUM": "Offer a dedicated advisor and early access to new collections",
    "VIP_GOLD": "Invite to the loyalty programme's upper level with a tailored offer",
    "CLIENT_FIDELE": "Send personalised recommendations to grow the basket",
    "CLIENT_STANDARD": "Engage with a welcome offer on a second purchase",
}

#: Unit-sales classes of the top-product report (strict bounds) and their actions.
PRODUCT_CLASSES = [(500, "BESTSELLER"), (200, "POPULAIRE"), (50, "CORRECT")]
PRODUCT_ACTION = {
    "BESTSELLER": "Secure stock and keep the product prominent",
    "POPULAIRE": "Maintain stock and feature in promotions",
    "CORRECT": "Monitor sales and test bundles",
    "FAIBLE": "Review pricing or consider delisting",
}

#: Revenue classes of the store ranking (strict bounds) and their plans.
STORE_CLASSES = [(500_000, "TOP PERFORMER"), (200_000, "BON PERFORMER"), (100_000, "STANDARD")]
STORE_PLAN = {
    "TOP PERFORMER": "Share practices across the network and protect staffing",
    "BON PERFORMER": "Target the gap to the top stores with local campaigns",
    "STANDARD": "Review assortment and opening hours",
    "SOUS-PERFORMER": "Run a full diagnostic of traffic, conversion and basket",
}


def _map_text(key: F.Column, mapping: dict[str, str]) -> F.Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])[key]


def _rank_top(df: DataFrame, order: list, n: int | None) -> DataFrame:
    """Sort, keep the first n rows (all when n is None) and number them 1..n."""
    ordered = df.orderBy(*order)
    if n is not None:
        ordered = ordered.limit(n)
    return ordered.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def customer_spend(t: Tables) -> DataFrame:
    """Per customer with orders (all statuses): order count, spend and mean order."""
    return t.order_cols("customer_id", "total_amount").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_amount").alias("spend"),
        mean("total_amount").alias("avg_amount"),
        F.sum("total_amount").cast("decimal(38,6)").alias("_spend_exact"),
        F.count("total_amount").alias("_n"),
    )


def top_customers(spark: SparkSession, source, n: int = 10) -> DataFrame:
    """The n customers with the highest spend, with value tier and advice.

    Tiers use strict bounds on the unrounded spend (exactly 5,000 is
    CLIENT_FIDELE).
    """
    t = load_tables(spark, source)
    spend = customer_spend(t).join(
        t.customers.select("customer_id", full_name().alias("customer_name"), "email"), "customer_id"
    )
    top = _rank_top(spend, [F.col("spend").desc(), F.col("customer_id").asc()], n)
    tier = tier_label("spend", CUSTOMER_TIERS, "CLIENT_STANDARD", inclusive=False)
    out = (
        top.withColumn("tier", tier)
        .withColumn("advice", _map_text(F.col("tier"), CUSTOMER_ADVICE))
        .withColumn("total_spent", F.round("spend", 2))
        .withColumn("avg_basket", F.round(F.col("_spend_exact") / F.col("_n"), 2))
    )
    return conform(
        out,
        "rank int, customer_id bigint, customer_name string, email string, order_count bigint, "
        "total_spent decimal(22,2), avg_basket decimal(22,2), tier string, advice string",
    )


def top_products(spark: SparkSession, source, n: int = 15) -> DataFrame:
    """The n products with the most units sold (all statuses), with undiscounted revenue."""
    t = load_tables(spark, source)
    agg = t.lines.groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold"),
        F.sum(F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")).alias("gross"),
    )
    agg = agg.join(
        t.dim("products", "product_id", F.col("name").alias("product_name"), "brand", "category_id"), "product_id"
    ).join(t.dim("categories", "category_id", F.col("name").alias("category_name")), "category_id")
    top = _rank_top(agg, [F.col("units_sold").desc(), F.col("product_id").asc()], n)
    perf = tier_label("units_sold", PRODUCT_CLASSES, "FAIBLE", inclusive=False)
    out = (
        top.withColumn("performance", perf)
        .withColumn("action", _map_text(F.col("performance"), PRODUCT_ACTION))
        .withColumn("gross_revenue", F.round("gross", 2))
    )
    return conform(
        out,
        "rank int, product_id bigint, product_name string, brand string, category_name string, "
        "units_sold bigint, gross_revenue decimal(22,2), performance string, action string",
    )


def store_ranking(spark: SparkSession, source) -> DataFrame:
    """Every store with orders, ranked by revenue, with performance class and plan.

    The store table has a fixed size, so the ranking window runs over at most
    one row per store.
    """
    t = load_tables(spark, source)
    agg = t.order_cols("store_id", "total_amount").groupBy("store_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_amount").alias("revenue_raw"),
        F.sum("total_amount").cast("decimal(38,6)").alias("_sum"),
        F.count("total_amount").alias("_n"),
    )
    agg = agg.join(t.dim("stores", "store_id", F.col("name").alias("store_name"), "city", "region"), "store_id")
    ranked = _rank_top(agg, [F.col("revenue_raw").desc(), F.col("store_id").asc()], None)
    perf = tier_label("revenue_raw", STORE_CLASSES, "SOUS-PERFORMER", inclusive=False)
    out = (
        ranked.withColumn("performance", perf)
        .withColumn("plan", _map_text(F.col("performance"), STORE_PLAN))
        .withColumn("revenue", F.round("revenue_raw", 2))
        .withColumn("avg_basket", F.round(F.col("_sum") / F.col("_n"), 2))
    )
    return conform(
        out,
        "rank int, store_id bigint, store_name string, city string, region string, "
        "order_count bigint, revenue decimal(22,2), avg_basket decimal(22,2), "
        "performance string, plan string",
    )


def executive_kpis(spark: SparkSession, source) -> DataFrame:
    """Four headline KPIs: revenue, high-spend customers, best-selling products, top stores."""
    t = load_tables(spark, source)
    o = t.order_cols("customer_id", "store_id", "total_amount")
    revenue = o.agg(F.round(F.sum("total_amount"), 0).alias("v")).select(
        F.lit("PERFORMANCE").alias("domain"), F.lit("Chiffre d'affaires total").alias("kpi_name"),
        F.col("v").alias("kpi_value"), F.lit("euros").alias("unit"),
        F.lit("Total order revenue, all statuses").alias("comment"),
        F.lit("Track against the monthly plan").alias("action"),
    )
    clients = (
        o.groupBy("customer_id").agg(F.sum("total_amount").alias("s"))
        .join(t.customers.select("customer_id"), "customer_id")
        .agg(F.count(F.when(F.col("s") > 5000, 1)).alias("v"))
        .select(F.lit("CLIENTS").alias("domain"), F.lit("Clients à forte valeur").alias("kpi_name"),
                F.col("v").alias("kpi_value"), F.lit("clients").alias("unit"),
                F.lit("Customers with more than 5,000 in orders").alias("comment"),
                F.lit("Enrol them in the premium programme").alias("action"))
    )
    produits = (
        t.lines.groupBy("product_id").agg(F.sum("quantity").alias("u"))
        .join(t.dim("products", "product_id"), "product_id")
        .agg(F.count(F.when(F.col("u") > 500, 1)).alias("v"))
        .select(F.lit("PRODUITS").alias("domain"), F.lit("Produits best-sellers").alias("kpi_name"),
                F.col("v").alias("kpi_value"), F.lit("produits").alias("unit"),
                F.lit("Products with more than 500 units sold").alias("comment"),
                F.lit("Secure their supply").alias("action"))
    )
    reseau = (
        o.groupBy("store_id").agg(F.sum("total_amount").alias("s"))
        .join(t.dim("stores", "store_id"), "store_id")
        .agg(F.count(F.when(F.col("s") > 500_000, 1)).alias("v"))
        .select(F.lit("RESEAU").alias("domain"), F.lit("Magasins top performers").alias("kpi_name"),
                F.col("v").alias("kpi_value"), F.lit("magasins").alias("unit"),
                F.lit("Stores with more than 500,000 in revenue").alias("comment"),
                F.lit("Share their practices across the network").alias("action"))
    )
    cols = "domain string, kpi_name string, kpi_value decimal(22,0), unit string, comment string, action string"
    return conform(
        conform(revenue, cols).unionByName(conform(clients, cols)).unionByName(conform(produits, cols))
        .unionByName(conform(reseau, cols)),
        cols,
    )


BRIEF_COLUMNS = (
    "request_id bigint, question string, total_customers bigint, total_orders bigint, "
    "total_revenue decimal(22,0), avg_basket decimal(22,2), top5 string, premium_count bigint, "
    "gold_count bigint, brief string"
)


def brief_figures(t: Tables) -> DataFrame:
    """The one-row context every brief shares: totals, top five spenders, high-spend counts."""
    o = t.order_cols("customer_id", "total_amount")
    totals = o.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.round(F.sum("total_amount"), 0).alias("total_revenue"),
        F.round(F.sum("total_amount").cast("decimal(38,6)") / F.count("total_amount"), 2).alias("avg_basket"),
    )
    n_customers = t.customers.agg(F.count(F.lit(1)).alias("total_customers"))
    spend = o.groupBy("customer_id").agg(F.sum("total_amount").alias("spend"), F.count(F.lit(1)).alias("n")).join(
        t.customers.select("customer_id", "first_name", "last_name", "email"), "customer_id"
    )
    counts = spend.agg(
        F.count(F.when(F.col("spend") > 10_000, 1)).alias("premium_count"),
        F.count(F.when(F.col("spend").between(5_000, 10_000), 1)).alias("gold_count"),
    )
    top = spend.orderBy(F.col("spend").desc(), F.col("customer_id").asc()).limit(5)
    line = F.concat(
        F.col("first_name"), F.lit(" "), F.col("last_name"), F.lit(" ("), F.col("email"), F.lit(") - CA: "),
        F.round("spend", 0).cast("decimal(22,0)").cast("string"), F.lit("€, Commandes: "), F.col("n").cast("string"),
    )
    top5 = top.select(F.struct(F.col("spend"), (-F.col("customer_id")).alias("k"), line.alias("l")).alias("s")).agg(
        F.array_join(
            F.transform(F.reverse(F.array_sort(F.collect_list("s"))), lambda x: x["l"]), "\n"
        ).alias("top5")
    )
    return one_row(t.spark, n_customers, totals, counts, top5)


def customer_brief(spark: SparkSession, source) -> DataFrame:
    """For each logged question, the customer context brief handed to the assistant.

    The figures form one row computed once; it is attached to every distinct
    request of the log as a scalar subquery.
    """
    t = load_tables(spark, source)
    questions = (
        t.raw("audit_log").where(F.col("log_type") == "REQUEST")
        .groupBy("request_id").agg(F.min("request_message").alias("question"))
    )
    fig = brief_figures(t)
    out = attach_row(questions, fig).withColumn(
        "brief",
        F.concat_ws(
            "\n",
            F.lit("Contexte clients"),
            F.concat(F.lit("Clients: "), F.col("total_customers").cast("string")),
            F.concat(F.lit("Commandes: "), F.col("total_orders").cast("string")),
            F.concat(F.lit("Chiffre d'affaires: "), F.col("total_revenue").cast("string"), F.lit("€")),
            F.concat(F.lit("Panier moyen: "), F.col("avg_basket").cast("string"), F.lit("€")),
            F.lit("Top 5 clients:"),
            F.col("top5"),
            F.concat(F.lit("Clients > 10 000€: "), F.col("premium_count").cast("string")),
            F.concat(F.lit("Clients 5 000-10 000€: "), F.col("gold_count").cast("string")),
            F.concat(F.lit("Question: "), F.coalesce(F.col("question"), F.lit(""))),
        ),
    )
    return conform(out, BRIEF_COLUMNS)


TABLE_FUNCTIONS = {
    "top_customers": (top_customers,
                      "rank INT, customer_id BIGINT, customer_name STRING, email STRING, order_count BIGINT, "
                      "total_spent DECIMAL(22,2), avg_basket DECIMAL(22,2), tier STRING, advice STRING"),
    "top_products": (top_products,
                     "rank INT, product_id BIGINT, product_name STRING, brand STRING, category_name STRING, "
                     "units_sold BIGINT, gross_revenue DECIMAL(22,2), performance STRING, action STRING"),
    "store_ranking": (store_ranking,
                      "rank INT, store_id BIGINT, store_name STRING, city STRING, region STRING, order_count BIGINT, "
                      "revenue DECIMAL(22,2), avg_basket DECIMAL(22,2), performance STRING, plan STRING"),
    "executive_kpis": (executive_kpis,
                       "domain STRING, kpi_name STRING, kpi_value DECIMAL(22,0), unit STRING, comment STRING, "
                       "action STRING"),
}


def _sql_text(value) -> str:
    return "NULL" if value is None else "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_sql_functions(spark: SparkSession, source) -> list[str]:
    """Register the tables as views and the report operators as SQL functions.

    ``top_customers()``, ``top_products()``, ``store_ranking()`` and
    ``executive_kpis()`` are SQL table functions over views of the operators;
    ``customer_brief(question)`` is a scalar function whose shared figures (one
    row, computed once by Spark) are embedded in its body.
    """
    from comptoir.plans.views import register_views

    t = load_tables(spark, source)
    register_views(spark, t)
    names = []
    for name, (fn, cols) in TABLE_FUNCTIONS.items():
        fn(spark, t).createOrReplaceTempView(f"{name}_rows")
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}() RETURNS TABLE ({cols}) RETURN SELECT * FROM {name}_rows"
        )
        names.append(name)
    fig = brief_figures(t).first()
    body = (
        "concat_ws(char(10), 'Contexte clients', "
        f"concat('Clients: ', {_sql_text(fig['total_customers'])}), "
        f"concat('Commandes: ', {_sql_text(fig['total_orders'])}), "
        f"concat('Chiffre d''affaires: ', {_sql_text(fig['total_revenue'])}, '€'), "
        f"concat('Panier moyen: ', {_sql_text(fig['avg_basket'])}, '€'), "
        f"'Top 5 clients:', {_sql_text(fig['top5'])}, "
        f"concat('Clients > 10 000€: ', {_sql_text(fig['premium_count'])}), "
        f"concat('Clients 5 000-10 000€: ', {_sql_text(fig['gold_count'])}), "
        "concat('Question: ', coalesce(question, '')))"
    )
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION customer_brief(question STRING) RETURNS STRING RETURN {body}")
    names.append("customer_brief")
    return names


def sql_table_functions(spark: SparkSession, source) -> DataFrame:
    """Register the SQL functions and call each once in SQL: (function_name, rows_returned)."""
    register_sql_functions(spark, source)
    parts = [
        f"SELECT '{name}' AS function_name, count(*) AS rows_returned FROM {name}()" for name in TABLE_FUNCTIONS
    ]
    parts.append(
        "SELECT 'customer_brief' AS function_name, count(*) AS rows_returned "
        "FROM (SELECT customer_brief('Quels sont nos meilleurs clients ?') AS brief)"
    )
    return conform(spark.sql(" UNION ALL ".join(parts)), "function_name string, rows_returned bigint")


# Reference SQL (DuckDB) for the tests.
TOP_CUSTOMERS_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_orders),
g AS (SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.email,
             count(DISTINCT o.order_id) AS order_count, sum(o.total_amount) AS spend,
             round(sum(o.total_amount) / count(o.total_amount), 2) AS avg_basket
      FROM customers c JOIN o ON o.customer_id = c.customer_id GROUP BY c.customer_id, c.first_name, c.last_name, c.email)
SELECT row_number() OVER (ORDER BY spend DESC, customer_id)::INT AS rank, customer_id, customer_name, email, order_count,
       round(spend, 2) AS total_spent, avg_basket,
       CASE WHEN spend > 10000 THEN 'VIP_PREMIUM' WHEN spend > 5000 THEN 'VIP_GOLD'
            WHEN spend > 2000 THEN 'CLIENT_FIDELE' ELSE 'CLIENT_STANDARD' END AS tier
FROM g ORDER BY spend DESC, customer_id LIMIT 10
"""

TOP_PRODUCTS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
g AS (SELECT p.product_id, p.name AS product_name, p.brand, c.name AS category_name, sum(l.quantity)::BIGINT AS units_sold,
             round(sum(l.quantity * l.unit_price), 2) AS gross_revenue
      FROM products p JOIN categories c ON c.category_id = p.category_id JOIN l ON l.product_id = p.product_id GROUP BY ALL)
SELECT row_number() OVER (ORDER BY units_sold DESC, product_id)::INT AS rank, product_id, product_name, brand,
       category_name, units_sold, gross_revenue,
       CASE WHEN units_sold > 500 THEN 'BESTSELLER' WHEN units_sold > 200 THEN 'POPULAIRE'
            WHEN units_sold > 50 THEN 'CORRECT' ELSE 'FAIBLE' END AS performance
FROM g ORDER BY units_sold DESC, product_id LIMIT 15
"""

STORE_RANKING_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_orders),
g AS (SELECT s.store_id, s.name AS store_name, s.city, s.region, count(DISTINCT o.order_id) AS order_count,
             sum(o.total_amount) AS rev, round(sum(o.total_amount) / count(o.total_amount), 2) AS avg_basket
      FROM stores s JOIN o ON o.store_id = s.store_id GROUP BY ALL)
SELECT row_number() OVER (ORDER BY rev DESC, store_id)::INT AS rank, store_id, store_name, city, region, order_count,
       round(rev, 2) AS revenue, avg_basket,
       CASE WHEN rev > 500000 THEN 'TOP PERFORMER' WHEN rev > 200000 THEN 'BON PERFORMER'
            WHEN rev > 100000 THEN 'STANDARD' ELSE 'SOUS-PERFORMER' END AS performance
FROM g
"""

EXECUTIVE_KPIS_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_orders), l AS (SELECT DISTINCT * FROM order_lines)
SELECT 'PERFORMANCE' AS domain, round(sum(total_amount), 0) AS kpi_value, 'euros' AS unit FROM o
UNION ALL
SELECT 'CLIENTS', count(*), 'clients' FROM (SELECT c.customer_id FROM customers c JOIN o ON o.customer_id = c.customer_id
       GROUP BY c.customer_id HAVING sum(o.total_amount) > 5000)
UNION ALL
SELECT 'PRODUITS', count(*), 'produits' FROM (SELECT p.product_id FROM products p JOIN l ON l.product_id = p.product_id
       GROUP BY p.product_id HAVING sum(l.quantity) > 500)
UNION ALL
SELECT 'RESEAU', count(*), 'magasins' FROM (SELECT s.store_id FROM stores s JOIN o ON o.store_id = s.store_id
       GROUP BY s.store_id HAVING sum(o.total_amount) > 500000)
"""

CUSTOMER_BRIEF_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_orders),
s AS (SELECT c.customer_id, c.first_name, c.last_name, c.email, sum(o.total_amount) AS spend, count(*) AS n
      FROM customers c JOIN o ON o.customer_id = c.customer_id GROUP BY ALL),
top AS (SELECT string_agg(first_name || ' ' || last_name || ' (' || email || ') - CA: ' || round(spend, 0)::DECIMAL(22,0)
                          || '€, Commandes: ' || n, chr(10) ORDER BY spend DESC, customer_id) AS top5
        FROM (SELECT * FROM s ORDER BY spend DESC, customer_id LIMIT 5)),
q AS (SELECT request_id, min(request_message) AS question FROM audit_log WHERE log_type = 'REQUEST' GROUP BY 1)
SELECT q.request_id, q.question, (SELECT count(*) FROM customers) AS total_customers,
       (SELECT count(DISTINCT order_id) FROM o) AS total_orders, (SELECT round(sum(total_amount), 0) FROM o) AS total_revenue,
       (SELECT ((2 * (sum(total_amount) * 100)::HUGEINT + count(*)) // (2 * count(*)))::DECIMAL(38,0) * 0.01 FROM o) AS avg_basket,
       top.top5, (SELECT count(*) FROM s WHERE spend > 10000) AS premium_count,
       (SELECT count(*) FROM s WHERE spend BETWEEN 5000 AND 10000) AS gold_count
FROM q, top
"""

SQL_TABLE_FUNCTIONS_SQL = """
SELECT 'top_customers' AS function_name, least(10, count(DISTINCT o.customer_id)) AS rows_returned
FROM retail_orders o JOIN customers c ON c.customer_id = o.customer_id
UNION ALL SELECT 'top_products', least(15, count(DISTINCT l.product_id))
FROM order_lines l JOIN products p ON p.product_id = l.product_id JOIN categories c ON c.category_id = p.category_id
UNION ALL SELECT 'store_ranking', count(DISTINCT o.store_id) FROM retail_orders o JOIN stores s ON s.store_id = o.store_id
UNION ALL SELECT 'executive_kpis', 4
UNION ALL SELECT 'customer_brief', 1
"""
