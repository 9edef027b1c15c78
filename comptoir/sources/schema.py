"""Declared schemas of the retail tables.

Each table lists its columns with Spark types, the columns that must not be
null, its key, its clustering keys, the widths of its text columns and its
domain checks. The loaders, the quality checks and the writers all read these
specs, so a table's rules are stated once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_ddl(ddl: str) -> list[tuple[str, str]]:
    """Split ``"a bigint, b decimal(22,2), c array<string>"`` into (name, type) pairs."""
    parts, depth, cur = [], 0, []
    for ch in ddl:
        if ch in "(<":
            depth += 1
        elif ch in ")>":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append("".join(cur).strip())
            cur = []
        else:
            cur.append(ch)
    if "".join(cur).strip():
        parts.append("".join(cur).strip())
    out = []
    for p in parts:
        name, typ = p.split(None, 1)
        out.append((name, typ.strip()))
    return out


@dataclass(frozen=True)
class TableSpec:
    name: str
    ddl: str
    required: tuple[str, ...]
    key: tuple[str, ...]
    clustering: tuple[str, ...]
    widths: dict[str, int] = field(default_factory=dict)
    #: Values of columns that an input lacks altogether; a null in a column that is there stays null.
    defaults: dict[str, object] = field(default_factory=dict)

    @property
    def columns(self) -> list[tuple[str, str]]:
        return split_ddl(self.ddl)

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in self.columns]


CATEGORIES = TableSpec(
    "categories",
    "category_id bigint, name string, description string, parent_category_id bigint, created_date timestamp_ntz",
    required=("category_id", "name"),
    key=("category_id",),
    clustering=("category_id",),
    widths={"name": 100},
)

PRODUCTS = TableSpec(
    "products",
    "product_id bigint, name string, category_id bigint, brand string, price decimal(10,2), "
    "cost decimal(10,2), stock_quantity int, supplier string, created_date timestamp_ntz",
    required=("product_id", "name", "category_id", "price", "cost"),
    key=("product_id",),
    clustering=("category_id", "brand"),
    widths={"name": 200, "brand": 100, "supplier": 100},
    defaults={"stock_quantity": 0},
)

STORES = TableSpec(
    "stores",
    "store_id bigint, name string, address string, city string, region string, country string, "
    "postal_code string, manager_name string, opening_date date, store_type string, surface_m2 int, "
    "created_date timestamp_ntz",
    required=("store_id", "name", "city", "country"),
    key=("store_id",),
    clustering=("country", "region", "city"),
    widths={
        "name": 150, "address": 300, "city": 100, "region": 100, "country": 100,
        "postal_code": 20, "manager_name": 100, "store_type": 50,
    },
    defaults={"country": "France", "store_type": "Standard"},
)

CUSTOMERS = TableSpec(
    "customers",
    "customer_id bigint, first_name string, last_name string, email string, phone string, "
    "address string, city string, region string, country string, postal_code string, "
    "date_of_birth date, gender string, customer_segment string, registration_date date, "
    "last_login_date timestamp_ntz, is_active boolean, created_date timestamp_ntz",
    required=("customer_id", "first_name", "last_name", "email", "country", "registration_date"),
    key=("customer_id",),
    clustering=("customer_segment", "country", "registration_date"),
    widths={
        "first_name": 100, "last_name": 100, "email": 255, "phone": 20, "address": 300,
        "city": 100, "region": 100, "country": 100, "postal_code": 20, "gender": 10,
        "customer_segment": 50,
    },
    defaults={"country": "France", "customer_segment": "Standard", "is_active": True},
)

ORDERS = TableSpec(
    "retail_orders",
    "order_id bigint, customer_id bigint, store_id bigint, order_date timestamp_ntz, status string, "
    "total_amount decimal(12,2), discount_amount decimal(10,2), tax_amount decimal(10,2), "
    "payment_method string, shipping_address string, delivery_date timestamp_ntz, notes string, "
    "created_date timestamp_ntz",
    required=("order_id", "customer_id", "store_id", "order_date", "status", "total_amount"),
    key=("order_id",),
    clustering=("order_date", "store_id"),
    widths={"status": 50, "payment_method": 50},
    defaults={"status": "Pending", "discount_amount": 0, "tax_amount": 0},
)

ORDER_LINES = TableSpec(
    "order_lines",
    "order_item_id bigint, order_id bigint, product_id bigint, quantity int, "
    "unit_price decimal(10,2), discount_percent decimal(5,2)",
    required=("order_item_id", "order_id", "product_id", "quantity", "unit_price"),
    key=("order_item_id",),
    clustering=("order_id", "product_id"),
    defaults={"discount_percent": 0},
)

AUDIT_LOG = TableSpec(
    "audit_log",
    "request_id bigint, agent_name string, log_type string, request_message string, "
    "request_context string, response_data string, created_at timestamp_ntz",
    required=("request_id", "agent_name", "log_type", "created_at"),
    key=(),
    clustering=("created_at",),
)

AGENT_RESPONSES = TableSpec(
    "agent_responses",
    "response_id bigint, created_at timestamp_ntz, output_text string, "
    "output array<struct<type:string,output:string>>",
    required=("response_id", "created_at", "output"),
    key=("response_id",),
    clustering=("created_at",),
)

STORE_MANAGERS = TableSpec(
    "store_managers", "store_id bigint, manager_email string",
    required=("store_id", "manager_email"), key=(), clustering=("store_id",),
)

USER_REGIONS = TableSpec(
    "user_regions", "email string, region string",
    required=("email", "region"), key=(), clustering=("email",),
)

MARKETING_SPEND = TableSpec(
    "marketing_spend", "month date, amount decimal(12,2)",
    required=("month", "amount"), key=("month",), clustering=("month",),
)

#: The six core retail tables, parents first.
RETAIL_TABLES: tuple[TableSpec, ...] = (CATEGORIES, PRODUCTS, STORES, CUSTOMERS, ORDERS, ORDER_LINES)

ALL_TABLES: dict[str, TableSpec] = {
    s.name: s
    for s in RETAIL_TABLES
    + (AUDIT_LOG, AGENT_RESPONSES, STORE_MANAGERS, USER_REGIONS, MARKETING_SPEND)
}

#: Foreign keys as (table, column, referenced table, referenced column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("categories", "parent_category_id", "categories", "category_id"),
    ("products", "category_id", "categories", "category_id"),
    ("retail_orders", "customer_id", "customers", "customer_id"),
    ("retail_orders", "store_id", "stores", "store_id"),
    ("order_lines", "order_id", "retail_orders", "order_id"),
    ("order_lines", "product_id", "products", "product_id"),
)

# Declared value lists of the enumerated columns.
STORE_TYPES = ["Flagship", "Standard", "Outlet", "Pop-up"]
SEGMENTS = ["Premium", "Standard", "Bronze"]
GENDERS = ["M", "F", "Non-binaire"]
STATUSES = ["Pending", "Processing", "Shipped", "Delivered", "Cancelled"]
PAYMENT_METHODS = ["Credit Card", "Debit Card", "Cash", "PayPal", "Apple Pay"]


def domain_rules() -> list[tuple[str, str, Column]]:
    """The twelve range and value-list checks as (table, rule, predicate); null passes."""
    c = F.col
    return [
        ("products", "price_positive", c("price") > 0),
        ("products", "cost_positive", c("cost") > 0),
        ("stores", "store_type_valid", c("store_type").isin(STORE_TYPES)),
        ("stores", "surface_positive", c("surface_m2") > 0),
        ("customers", "segment_valid", c("customer_segment").isin(SEGMENTS)),
        ("customers", "gender_valid", c("gender").isin(GENDERS)),
        ("retail_orders", "status_valid", c("status").isin(STATUSES)),
        ("retail_orders", "payment_valid", c("payment_method").isin(PAYMENT_METHODS)),
        ("retail_orders", "total_non_negative", c("total_amount") >= 0),
        ("order_lines", "quantity_positive", c("quantity") > 0),
        ("order_lines", "unit_price_positive", c("unit_price") > 0),
        ("order_lines", "discount_range", c("discount_percent").between(0, 100)),
    ]
