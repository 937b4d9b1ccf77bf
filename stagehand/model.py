"""The order model: seven tables, their cleaning and their rules.

customers <- orders <- order_items -> products
                    <- payments
                    <- order_status_history
                    <- order_audit

``order_items.unit_price`` is already discounted, so a line total is unit price
times quantity with no discount term.
"""

from __future__ import annotations

from decimal import Decimal

from .spec import (BLANK_NULL, BOOL_WORD, DECIMAL, DELETION, INSTANT, INT, INT_FLAG, KEY,
                   LOWER, RUN_START, TIMESTAMP, TRIM, UPPER, Bound, ColumnSpec, TableSpec)

# Required formats, each matching the whole value (ASCII letter classes).
EMAIL_PATTERN = r"^[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]+$"
PHONE_PATTERN = r"^\+5959[0-9]{8}$"
SKU_PATTERN = r"^SKU-[A-Z0-9]{10}$"
PRODUCT_NAME_PATTERN = r"^[A-Z][a-zA-Z]* [a-z]+ [A-Z0-9]+$"
CATEGORY_PATTERN = r"^[a-z]+$"
BRAND_PATTERN = r"^[A-Z][a-zA-Z]*$"
CURRENCY_PATTERN = r"^[A-Z]{3}$"
AUDIT_VALUE_PATTERN = r"^[A-Z0-9]{6}$"

# Allowed values of the code columns.
SEGMENTS = ("retail", "wholesale", "online_only", "vip")
CHANNELS = ("mobile", "web", "store", "phone")
PAYMENT_METHODS = ("card", "transfer", "cash", "wallet")
PAYMENT_STATUSES = ("rejected", "pending", "approved", "refunded")
HISTORY_STATUSES = ("created", "paid", "packed", "shipped", "delivered", "cancelled", "refunded")
HISTORY_CHANGED_BY = ("user", "payment_gateway", "ops", "system", "warehouse")
AUDIT_FIELDS = ("current_status", "customer_phone", "notes", "order_total", "shipping_address")
AUDIT_CHANGED_BY = ("system", "support", "ops")

# Statuses that may carry a reason, and the reasons they accept (case-sensitive).
CLOSING_STATUSES = ("cancelled", "refunded")
STATUS_REASONS = ("chargeback", "customer_request", "fraud_check", "out_of_stock",
                  "payment_failed", "return", "service_issue")

ZERO = Decimal("0")
ONE = Decimal("1")

CUSTOMERS = TableSpec(
    name="customers",
    export="raw_customers",
    key="customer_id",
    columns=(
        ColumnSpec("customer_id", KEY),
        ColumnSpec("full_name", clean=TRIM, max_length=100),
        ColumnSpec("email", clean=LOWER, pattern=EMAIL_PATTERN),
        ColumnSpec("phone", clean=TRIM, max_length=13, pattern=PHONE_PATTERN),
        ColumnSpec("city", clean=TRIM, max_length=50),
        ColumnSpec("segment", clean=LOWER, max_length=50, domain=SEGMENTS),
        ColumnSpec("created_at", TIMESTAMP),
        ColumnSpec("is_active", INT_FLAG),
        ColumnSpec("deleted_at", DELETION, required=False),
    ),
    unique=("email",),
    first_wins=("phone", "src_row"),
    soft_delete=("is_active", "deleted_at"),
    extra_export_columns=("src_row",),
)

PRODUCTS = TableSpec(
    name="products",
    export="raw_products",
    key="product_id",
    columns=(
        ColumnSpec("product_id", KEY),
        ColumnSpec("sku", clean=TRIM, max_length=14, pattern=SKU_PATTERN),
        ColumnSpec("product_name", clean=TRIM, max_length=100, pattern=PRODUCT_NAME_PATTERN),
        ColumnSpec("category", clean=LOWER, max_length=50, pattern=CATEGORY_PATTERN),
        ColumnSpec("brand", clean=TRIM, max_length=50, pattern=BRAND_PATTERN),
        ColumnSpec("unit_price", DECIMAL, precision=10, scale=2, lower=Bound(ZERO, False)),
        ColumnSpec("unit_cost", DECIMAL, precision=10, scale=2, lower=Bound(ZERO, False)),
        ColumnSpec("created_at", TIMESTAMP),
        ColumnSpec("is_active", BOOL_WORD),
        ColumnSpec("deleted_at", DELETION, required=False),
    ),
    unique=("sku",),
    soft_delete=("is_active", "deleted_at"),
    defaults={"is_active": True},
)

ORDERS = TableSpec(
    name="orders",
    export="raw_orders",
    key="order_id",
    columns=(
        ColumnSpec("order_id", KEY),
        ColumnSpec("customer_id", KEY),
        ColumnSpec("order_datetime", TIMESTAMP),
        ColumnSpec("channel", clean=LOWER, max_length=50, domain=CHANNELS),
        ColumnSpec("currency", clean=UPPER, max_length=3, pattern=CURRENCY_PATTERN),
        ColumnSpec("current_status", clean=LOWER, max_length=50),
        ColumnSpec("is_active", BOOL_WORD),
        ColumnSpec("deleted_at", DELETION, required=False),
        ColumnSpec("order_total", DECIMAL, precision=10, scale=2, lower=Bound(ZERO, True)),
    ),
    parent=("customer_id", "customers"),
    soft_delete=("is_active", "deleted_at"),
    defaults={"is_active": True},
)

ORDER_ITEMS = TableSpec(
    name="order_items",
    export="raw_order_items",
    key="order_item_id",
    columns=(
        ColumnSpec("order_item_id", KEY),
        ColumnSpec("order_id", KEY),
        ColumnSpec("product_id", KEY),
        ColumnSpec("quantity", INT, lower=Bound(ZERO, False)),
        ColumnSpec("unit_price", DECIMAL, precision=10, scale=2, lower=Bound(ZERO, False)),
        ColumnSpec("discount_rate", DECIMAL, precision=4, scale=3,
                   lower=Bound(ZERO, True), upper=Bound(ONE, False)),
        ColumnSpec("line_total", DECIMAL, precision=10, scale=2),
    ),
    parent=("order_id", "orders"),
    reference=("product_id", "products"),
    line_total=True,
    defaults={"discount_rate": Decimal("0.000")},
)

PAYMENTS = TableSpec(
    name="payments",
    export="raw_payments",
    key="payment_id",
    columns=(
        ColumnSpec("payment_id", KEY),
        ColumnSpec("order_id", KEY),
        ColumnSpec("payment_datetime", TIMESTAMP),
        ColumnSpec("method", clean=LOWER, max_length=50, domain=PAYMENT_METHODS),
        ColumnSpec("payment_status", clean=LOWER, max_length=50, domain=PAYMENT_STATUSES),
        ColumnSpec("amount", DECIMAL, precision=10, scale=2, lower=Bound(ZERO, False)),
        ColumnSpec("currency", clean=UPPER, max_length=3, pattern=CURRENCY_PATTERN),
    ),
    parent=("order_id", "orders"),
    positive_amount="amount",
)

ORDER_STATUS_HISTORY = TableSpec(
    name="order_status_history",
    export="raw_status_history",
    key="status_history_id",
    columns=(
        ColumnSpec("status_history_id", KEY),
        ColumnSpec("order_id", KEY),
        ColumnSpec("status", clean=LOWER, max_length=50, domain=HISTORY_STATUSES),
        ColumnSpec("changed_at", INSTANT),
        ColumnSpec("changed_by", clean=LOWER, max_length=50, domain=HISTORY_CHANGED_BY),
        ColumnSpec("reason", clean=BLANK_NULL, required=False, max_length=50),
    ),
    parent=("order_id", "orders"),
    status_reason=STATUS_REASONS,
    closing_statuses=CLOSING_STATUSES,
    defaults={"changed_at": RUN_START},
)

ORDER_AUDIT = TableSpec(
    name="order_audit",
    export="raw_order_audit",
    key="audit_id",
    columns=(
        ColumnSpec("audit_id", KEY),
        ColumnSpec("order_id", KEY),
        ColumnSpec("field_name", clean=LOWER, max_length=50, domain=AUDIT_FIELDS),
        ColumnSpec("old_value", clean=UPPER, max_length=6, pattern=AUDIT_VALUE_PATTERN),
        ColumnSpec("new_value", clean=UPPER, max_length=6, pattern=AUDIT_VALUE_PATTERN),
        ColumnSpec("changed_at", TIMESTAMP),
        ColumnSpec("changed_by", clean=LOWER, max_length=50, domain=AUDIT_CHANGED_BY),
    ),
    parent=("order_id", "orders"),
)

# Foreign-key order: every parent comes before its children.
TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, PAYMENTS, ORDER_STATUS_HISTORY, ORDER_AUDIT)
BY_NAME = {t.name: t for t in TABLES}
CHILD_TABLES = (ORDER_ITEMS, PAYMENTS, ORDER_STATUS_HISTORY, ORDER_AUDIT)

# The data dictionary shipped with the exports: expected rows and column list per file.
# It lists order_total seventh for orders, unlike the export itself.
DICTIONARY_MANIFEST = {
    "customers": (30000, ["customer_id", "full_name", "email", "phone", "city", "segment",
                          "created_at", "is_active", "deleted_at"]),
    "products": (8000, ["product_id", "sku", "product_name", "category", "brand", "unit_price",
                        "unit_cost", "created_at", "is_active", "deleted_at"]),
    "orders": (120000, ["order_id", "customer_id", "order_datetime", "channel", "currency",
                        "current_status", "order_total", "is_active", "deleted_at"]),
    "order_items": (360000, ["order_item_id", "order_id", "product_id", "quantity", "unit_price",
                             "discount_rate", "line_total"]),
    "payments": (140000, ["payment_id", "order_id", "payment_datetime", "method",
                          "payment_status", "amount", "currency"]),
    "order_status_history": (250000, ["status_history_id", "order_id", "status", "changed_at",
                                      "changed_by", "reason"]),
    "order_audit": (80000, ["audit_id", "order_id", "field_name", "old_value", "new_value",
                            "changed_at", "changed_by"]),
}
