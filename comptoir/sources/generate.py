"""Seeded synthetic retail tables at any size, independent of partitioning.

Rows come from ``spark.range`` and every random draw is a hash of
``(seed, field, id)``, so the same seed gives the same rows under any number
of partitions or executors. Order totals are priced from the rounded lines
(:func:`price_lines`), as the loaders expect. Vocabularies are small and our own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.expressions import conform, line_total
from comptoir.sources.schema import CATEGORIES, CUSTOMERS, ORDER_LINES, ORDERS, PRODUCTS, STORES
from comptoir.sources.tables import load_tables

# City, region and postal code of the store and customer places: mid-sized towns, one with a leading zero.
PLACES = [
    ("Annecy", "Auvergne-Rhône-Alpes", "74000"),
    ("Bourg-en-Bresse", "Auvergne-Rhône-Alpes", "01000"),
    ("Caen", "Normandie", "14000"),
    ("Chartres", "Centre-Val de Loire", "28000"),
    ("Colmar", "Grand Est", "68000"),
    ("Dijon", "Bourgogne-Franche-Comté", "21000"),
    ("La Rochelle", "Nouvelle-Aquitaine", "17000"),
    ("Perpignan", "Occitanie", "66000"),
    ("Quimper", "Bretagne", "29000"),
    ("Versailles", "Île-de-France", "78000"),
]
FIRST_NAMES = ["Camille", "Louis", "Léa", "Hugo", "Chloé", "Jules", "Inès", "Gabriel", "Manon", "Arthur"]
LAST_NAMES = ["Martin", "Bernard", "Dubois", "Thomas", "Robert", "Richard", "Petit", "Durand", "Leroy", "Moreau"]
ROOT_CATEGORIES = [
    "Épicerie", "Boissons", "Frais", "Surgelés", "Hygiène", "Entretien", "Maison", "Jardin", "Bricolage", "Textile",
    "Chaussures", "Jouets", "Sport", "Multimédia", "Librairie", "Papeterie", "Animalerie", "Bébé", "Beauté", "Cave",
]
BRANDS = ["Atelier Nord", "Maison Ouest", "Terroir Sud", "Ligne Est", "Fabrique Centre", None]
SEGMENTS = ["Premium", "Standard", "Bronze"]
GENDERS = ["M", "F", "Non-binaire"]
STORE_TYPES = ["Flagship", "Standard", "Outlet", "Pop-up"]
PAYMENTS = ["Credit Card", "Debit Card", "Cash", "PayPal", "Apple Pay"]
# Status shares in percent, in cumulative order.
STATUS_WEIGHTS = [("Delivered", 60), ("Shipped", 15), ("Processing", 10), ("Pending", 8), ("Cancelled", 7)]
# Line discount percentages and their shares in percent.
DISCOUNT_WEIGHTS = [(0, 60), (5, 15), (10, 12), (15, 8), (20, 5)]

DEFAULT_SIZES = {"categories": 30, "products": 2_000, "stores": 100, "customers": 10_000, "orders": 50_000}


def draw(seed: int, field: str, id_col: Column) -> Column:
    """A uniform number in [0, 1) from a hash of (seed, field, id)."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(field), id_col)
    return F.pmod(h, F.lit(1_000_000_007)).cast("double") / F.lit(1_000_000_007.0)


def pick(values: list, u: Column) -> Column:
    """values[floor(u × len)], as a Spark array lookup."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.floor(u * len(values)) + 1).cast("int"))


def weighted(pairs: list[tuple], u: Column) -> Column:
    """The value whose cumulative share (in percent) first exceeds u × 100."""
    total = sum(w for _, w in pairs)
    expr, acc = None, 0
    for v, w in pairs:
        acc += w
        cond = u * total < acc
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return expr.otherwise(F.lit(pairs[-1][0]))


def generate_categories(spark: SparkSession, n: int = 30, seed: int = 42) -> DataFrame:
    """``n`` categories: a third of them are premium children of the first roots. Names past the list get a number."""
    children = n // 3
    roots = n - children
    i = F.col("id")
    again = F.floor((i - 1) / len(ROOT_CATEGORIES))
    named = F.element_at(F.array(*[F.lit(x) for x in ROOT_CATEGORIES]), (F.pmod(i - 1, F.lit(len(ROOT_CATEGORIES))) + 1).cast("int"))
    r = spark.range(1, roots + 1).select(
        i.alias("category_id"),
        F.when(again > 0, F.concat(named, F.lit(" "), (again + 1).cast("string"))).otherwise(named).alias("name"),
        F.lit(None).cast("string").alias("description"),
        F.lit(None).cast("bigint").alias("parent_category_id"),
    )
    kids = r.where(F.col("category_id") <= children).select(
        (F.col("category_id") + roots).alias("category_id"),
        F.concat(F.col("name"), F.lit(" Premium")).alias("name"),
        F.lit("Gamme premium").alias("description"),
        F.col("category_id").alias("parent_category_id"),
    )
    out = r.unionByName(kids).withColumn("created_date", F.lit("2023-01-01 00:00:00").cast("timestamp_ntz"))
    return conform(out, CATEGORIES.ddl)


def generate_products(spark: SparkSession, n: int, n_categories: int, seed: int = 42) -> DataFrame:
    """Products with a category, brand, unit cost, marked-up price, stock and supplier."""
    i = F.col("id")
    cost = F.round(F.lit(2.0) + draw(seed, "p.cost", i) * 198.0, 2)
    out = spark.range(1, n + 1).select(
        i.alias("product_id"),
        F.concat(F.lit("Produit "), F.lpad(i.cast("string"), 5, "0")).alias("name"),
        (F.floor(draw(seed, "p.cat", i) * n_categories) + 1).cast("bigint").alias("category_id"),
        pick(BRANDS, draw(seed, "p.brand", i)).alias("brand"),
        F.round(cost * (F.lit(1.3) + draw(seed, "p.markup", i) * 0.9), 2).alias("price"),
        cost.alias("cost"),
        F.floor(draw(seed, "p.stock", i) * 500).cast("int").alias("stock_quantity"),
        F.concat(F.lit("Fournisseur "), (F.floor(draw(seed, "p.sup", i) * 40) + 1).cast("string")).alias("supplier"),
        F.lit("2023-06-01 00:00:00").cast("timestamp_ntz").alias("created_date"),
    )
    return conform(out, PRODUCTS.ddl)


def _place(seed: int, field: str, i: Column) -> Column:
    places = F.array(*[F.struct(F.lit(c).alias("city"), F.lit(r).alias("region"), F.lit(p).alias("postal_code"))
                       for c, r, p in PLACES])
    return F.element_at(places, (F.floor(draw(seed, field, i) * len(PLACES)) + 1).cast("int"))


def generate_stores(spark: SparkSession, n: int, seed: int = 42) -> DataFrame:
    """Stores with a consistent city, region and postal code, a type and a surface."""
    i = F.col("id")
    pl = _place(seed, "s.place", i)
    out = spark.range(1, n + 1).select(
        i.alias("store_id"),
        F.concat(F.lit("Boutique "), pl["city"], F.lit(" "), F.lpad(i.cast("string"), 3, "0")).alias("name"),
        F.concat((F.floor(draw(seed, "s.num", i) * 200) + 1).cast("string"), F.lit(" rue du Commerce")).alias("address"),
        pl["city"].alias("city"), pl["region"].alias("region"), F.lit("France").alias("country"),
        pl["postal_code"].alias("postal_code"),
        F.concat(pick(FIRST_NAMES, draw(seed, "s.mf", i)), F.lit(" "), pick(LAST_NAMES, draw(seed, "s.ml", i))).alias("manager_name"),
        F.date_add(F.lit("2010-01-01").cast("date"), F.floor(draw(seed, "s.open", i) * 4000).cast("int")).alias("opening_date"),
        pick(STORE_TYPES, draw(seed, "s.type", i)).alias("store_type"),
        (F.floor(draw(seed, "s.surf", i) * 1900) + 100).cast("int").alias("surface_m2"),
        F.lit("2023-01-01 00:00:00").cast("timestamp_ntz").alias("created_date"),
    )
    return conform(out, STORES.ddl)


def generate_customers(spark: SparkSession, n: int, seed: int = 42, as_of: str = "2026-01-01") -> DataFrame:
    """Customers with identity, place, segment and past dates; about 90% active.

    The id is part of the email so emails are unique; ages are 18 to 80 at ``as_of``.
    """
    i = F.col("id")
    first = pick(FIRST_NAMES, draw(seed, "c.first", i))
    last = pick(LAST_NAMES, draw(seed, "c.last", i))
    pl = _place(seed, "c.place", i)
    asof = F.lit(as_of).cast("date")
    reg = F.date_add(F.lit("2019-01-01").cast("date"), F.floor(draw(seed, "c.reg", i) * 2500).cast("int"))
    out = spark.range(1, n + 1).select(
        i.alias("customer_id"), first.alias("first_name"), last.alias("last_name"),
        F.lower(F.concat(first, F.lit("."), last, i.cast("string"), F.lit("@example.com"))).alias("email"),
        F.concat(F.lit("06"), F.lpad(F.floor(draw(seed, "c.phone", i) * 1e8).cast("bigint").cast("string"), 8, "0")).alias("phone"),
        F.concat((F.floor(draw(seed, "c.num", i) * 200) + 1).cast("string"), F.lit(" avenue de la République")).alias("address"),
        pl["city"].alias("city"), pl["region"].alias("region"), F.lit("France").alias("country"),
        pl["postal_code"].alias("postal_code"),
        F.date_sub(asof, (F.lit(18 * 365) + F.floor(draw(seed, "c.age", i) * 62 * 365)).cast("int")).alias("date_of_birth"),
        pick(GENDERS, draw(seed, "c.gender", i)).alias("gender"),
        pick(SEGMENTS, draw(seed, "c.segment", i)).alias("customer_segment"),
        F.least(reg, F.date_sub(asof, 1)).alias("registration_date"),
        F.date_sub(asof, F.floor(draw(seed, "c.login", i) * 365).cast("int")).cast("timestamp_ntz").alias("last_login_date"),
        (draw(seed, "c.active", i) < 0.9).alias("is_active"),
        F.lit("2023-01-01 00:00:00").cast("timestamp_ntz").alias("created_date"),
    )
    return conform(out, CUSTOMERS.ddl)


def generate_order_items(
    spark: SparkSession, orders: DataFrame, products: DataFrame, max_lines: int = 8, seed: int = 42
) -> DataFrame:
    """1 to ``max_lines`` lines per order, list price ± 20%, weighted line discount.

    Products have a fixed size and are broadcast after a size check.
    """
    o = orders.select("order_id")
    n_lines = (F.floor(draw(seed, "o.lines", F.col("order_id")) * max_lines) + 1).cast("int")
    lines = o.select("order_id", F.explode(F.sequence(F.lit(1), n_lines)).alias("ln"))
    item = F.col("order_id") * 100 + F.col("ln")
    n_products = products.count()
    lines = lines.select(
        item.alias("order_item_id"), "order_id",
        (F.floor(draw(seed, "l.product", item) * n_products) + 1).cast("bigint").alias("product_id"),
        (F.floor(draw(seed, "l.qty", item) * 5) + 1).cast("int").alias("quantity"),
        draw(seed, "l.price", item).alias("_u"),
        weighted(DISCOUNT_WEIGHTS, draw(seed, "l.disc", item)).alias("discount_percent"),
    )
    prices = products.select("product_id", "price")
    dim = F.broadcast(prices) if n_products <= 1_000_000 else prices
    out = lines.join(dim, "product_id").withColumn(
        "unit_price", F.round(F.col("price") * (F.lit(0.8) + F.col("_u") * 0.4), 2)
    )
    return conform(out, ORDER_LINES.ddl)


def price_lines(lines: DataFrame, discount_rate: float = 0.05, tax_rate: float = 0.20) -> DataFrame:
    """Per order: subtotal of rounded line totals, order discount, tax on the discounted subtotal, total.

    Null line totals are skipped; each amount is rounded half up to 2 places
    after the previous rounding.
    """
    sub = lines.withColumn("line_total", line_total()).groupBy("order_id").agg(
        F.sum("line_total").alias("subtotal")
    )
    disc = F.round(F.col("subtotal") * F.lit(discount_rate).cast("decimal(10,4)"), 2)
    out = sub.withColumn("discount_amount", disc).withColumn(
        "tax_amount", F.round((F.col("subtotal") - F.col("discount_amount")) * F.lit(tax_rate).cast("decimal(10,4)"), 2)
    ).withColumn("total_amount", F.col("subtotal") - F.col("discount_amount") + F.col("tax_amount"))
    return conform(
        out,
        "order_id bigint, subtotal decimal(22,2), discount_amount decimal(22,2), tax_amount decimal(22,2), "
        "total_amount decimal(22,2)",
    )


def price_orders(spark: SparkSession, source, discount_rate: float = 0.05, tax_rate: float = 0.20) -> DataFrame:
    """Price each order of the line table (one line per order_item_id) from its lines."""
    t = load_tables(spark, source)
    return price_lines(t.lines.drop("line_total"), discount_rate, tax_rate)


def generate_orders(
    spark: SparkSession, n: int, n_customers: int, n_stores: int, products: DataFrame, seed: int = 42,
    max_lines: int = 8,
) -> tuple[DataFrame, DataFrame]:
    """Orders and their lines; totals are priced from the lines; delivery date only when delivered."""
    i = F.col("id")
    start = F.lit("2024-01-01 08:00:00").cast("timestamp_ntz")
    day = F.floor(draw(seed, "o.day", i) * 731).cast("int")
    minute = F.floor(draw(seed, "o.min", i) * 12 * 60).cast("int")
    order_date = start + F.make_dt_interval(day, F.lit(0), minute)
    status = weighted(STATUS_WEIGHTS, draw(seed, "o.status", i))
    base = spark.range(1, n + 1).select(
        i.alias("order_id"),
        (F.floor(draw(seed, "o.cust", i) * n_customers) + 1).cast("bigint").alias("customer_id"),
        (F.floor(draw(seed, "o.store", i) * n_stores) + 1).cast("bigint").alias("store_id"),
        order_date.alias("order_date"), status.alias("status"),
        pick(PAYMENTS, draw(seed, "o.pay", i)).alias("payment_method"),
        F.lit(None).cast("string").alias("shipping_address"),
        F.when(status == "Delivered", order_date + F.make_dt_interval(F.floor(draw(seed, "o.deliv", i) * 10 + 1).cast("int"))).alias("delivery_date"),
        F.lit(None).cast("string").alias("notes"),
        order_date.alias("created_date"),
    )
    lines = generate_order_items(spark, base, products, max_lines, seed)
    priced = price_lines(lines)
    orders = base.join(priced, "order_id")
    return conform(orders, ORDERS.ddl), lines


def generate_retail_data(
    spark: SparkSession, sizes: dict | None = None, seed: int = 42, as_of: str = "2026-01-01"
) -> dict[str, DataFrame]:
    """The six retail tables at the given sizes (``DEFAULT_SIZES`` otherwise), from one seed."""
    s = dict(DEFAULT_SIZES)
    s.update(sizes or {})
    cats = generate_categories(spark, s["categories"], seed)
    n_cats = cats.count()
    products = generate_products(spark, s["products"], n_cats, seed)
    stores = generate_stores(spark, s["stores"], seed)
    customers = generate_customers(spark, s["customers"], seed, as_of)
    orders, lines = generate_orders(spark, s["orders"], s["customers"], s["stores"], products, seed)
    return {
        "categories": cats, "products": products, "stores": stores, "customers": customers,
        "retail_orders": orders, "order_lines": lines,
    }


def generate_like(spark: SparkSession, source, seed: int = 42) -> DataFrame:
    """Generate a data set the size of the given tables and report each table's row count.

    Sizes are read from the given tables, so the generated volume grows with them.
    """
    t = load_tables(spark, source)
    sizes = {
        "categories": t.categories.count(),
        "products": t.products.count(),
        "stores": t.stores.count(),
        "customers": t.customers.count(),
        "orders": t.raw("retail_orders").select("order_id").distinct().count(),
    }
    data = generate_retail_data(spark, sizes, seed)
    rows = None
    for name, df in data.items():
        r = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        rows = r if rows is None else rows.unionByName(r)
    return rows


# Reference SQL (DuckDB) for the tests.
PRICE_ORDERS_SQL = """
WITH l AS (SELECT DISTINCT *, round(quantity * unit_price * (100 - discount_percent) * 0.01, 2) AS line_total FROM order_lines),
s AS (SELECT order_id, sum(line_total) AS subtotal FROM l GROUP BY 1),
d AS (SELECT *, round(subtotal * 0.05, 2) AS discount_amount FROM s)
SELECT order_id, subtotal, discount_amount, round((subtotal - discount_amount) * 0.20, 2) AS tax_amount,
       subtotal - discount_amount + round((subtotal - discount_amount) * 0.20, 2) AS total_amount
FROM d
"""
