"""Source data model of the marketplace: table schemas, implied keys and relationships.

Every column is nullable, as in the order-management database. Money is held as
``decimal(12,2)`` from the moment it is read, so sums are exact.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
TS = T.TimestampNTZType()
S = T.StringType()
I = T.IntegerType()
D = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ORDERS = "shop_orders"
ITEMS = "order_items"
PAYMENTS = "order_payments"
REVIEWS = "order_reviews"
CUSTOMERS = "shop_customers"
SELLERS = "shop_sellers"
PRODUCTS = "shop_products"
GEOLOCATION = "geolocation"
CATEGORY_TRANSLATION = "category_translation"

SCHEMAS: dict[str, T.StructType] = {
    ORDERS: _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", TS), ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
    ),
    ITEMS: _schema(
        ("order_id", S), ("order_item_id", S), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", TS), ("price", MONEY), ("freight_value", MONEY),
    ),
    PAYMENTS: _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", MONEY),
    ),
    REVIEWS: _schema(
        ("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", TS), ("review_answer_timestamp", TS),
    ),
    CUSTOMERS: _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S),
    ),
    SELLERS: _schema(
        ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S),
    ),
    PRODUCTS: _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", I),
        ("product_description_lenght", I), ("product_photos_qty", I), ("product_weight_g", I),
        ("product_length_cm", I), ("product_height_cm", I), ("product_width_cm", I),
    ),
    GEOLOCATION: _schema(
        ("geolocation_zip_code_prefix", S), ("geolocation_lat", D), ("geolocation_lng", D),
        ("geolocation_city", S), ("geolocation_state", S),
    ),
    CATEGORY_TRANSLATION: _schema(
        ("product_category_name", S), ("product_category_name_english", S),
    ),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SCHEMAS)


def stored_schema(table: str) -> T.StructType:
    """The schema as the source stores it: money as double (the database declares FLOAT)."""
    return T.StructType([T.StructField(f.name, D if f.dataType == MONEY else f.dataType, True)
                         for f in SCHEMAS[table].fields])


# The seven order-management tables that are copied into the lake.
LAKE_TABLES: tuple[str, ...] = (ORDERS, ITEMS, PAYMENTS, REVIEWS, CUSTOMERS, PRODUCTS, SELLERS)

# Implied keys; nothing is enforced in the source.
IMPLIED_KEYS: dict[str, tuple[str, ...]] = {
    ORDERS: ("order_id",),
    ITEMS: ("order_id", "order_item_id"),
    PAYMENTS: ("order_id", "payment_sequential"),
    REVIEWS: ("review_id", "order_id"),
    CUSTOMERS: ("customer_id",),
    PRODUCTS: ("product_id",),
    SELLERS: ("seller_id",),
    CATEGORY_TRANSLATION: ("product_category_name",),
}

# Key that a daily lake append checks before adding a row: order-level tables by
# order id; customers, products and sellers by their own id.
LAKE_APPEND_KEYS: dict[str, str] = {
    ORDERS: "order_id",
    ITEMS: "order_id",
    PAYMENTS: "order_id",
    REVIEWS: "order_id",
    CUSTOMERS: "customer_id",
    PRODUCTS: "product_id",
    SELLERS: "seller_id",
}

# (relation, child table, child column, parent table, parent column)
RELATIONSHIPS: tuple[tuple[str, str, str, str, str], ...] = (
    ("items_orders", ITEMS, "order_id", ORDERS, "order_id"),
    ("items_products", ITEMS, "product_id", PRODUCTS, "product_id"),
    ("items_sellers", ITEMS, "seller_id", SELLERS, "seller_id"),
    ("payments_orders", PAYMENTS, "order_id", ORDERS, "order_id"),
    ("reviews_orders", REVIEWS, "order_id", ORDERS, "order_id"),
    ("orders_customers", ORDERS, "customer_id", CUSTOMERS, "customer_id"),
    ("products_categories", PRODUCTS, "product_category_name", CATEGORY_TRANSLATION, "product_category_name"),
    ("customers_zips", CUSTOMERS, "customer_zip_code_prefix", GEOLOCATION, "geolocation_zip_code_prefix"),
    ("sellers_zips", SELLERS, "seller_zip_code_prefix", GEOLOCATION, "geolocation_zip_code_prefix"),
)

MONEY_COLUMNS: tuple[str, ...] = ("price", "freight_value", "payment_value")

# Warehouse tables and their column lists (the source's "lenght" spelling is kept).
FACT_SALES = "fact_sales"
DIM_CUSTOMER = "dim_customer"
DIM_PRODUCT = "dim_product"
DIM_SELLER = "dim_seller"
DIM_DATE = "dim_date"
DIMENSIONS: tuple[str, ...] = (DIM_CUSTOMER, DIM_PRODUCT, DIM_SELLER, DIM_DATE)
WAREHOUSE_TABLES: tuple[str, ...] = DIMENSIONS + (FACT_SALES,)

DIM_CUSTOMER_COLUMNS = ("customer_id", "customer_unique_id", "customer_zip_code_prefix",
                        "customer_city", "customer_state")
DIM_PRODUCT_COLUMNS = ("product_id", "product_category_name", "product_name_lenght",
                       "product_description_lenght")
DIM_SELLER_COLUMNS = ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")
DIM_KEYS: dict[str, str] = {
    DIM_CUSTOMER: "customer_id",
    DIM_PRODUCT: "product_id",
    DIM_SELLER: "seller_id",
    DIM_DATE: "full_date",
}
