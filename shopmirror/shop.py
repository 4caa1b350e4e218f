"""The shop's data model: tables, primary keys and foreign keys."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from shopmirror.session import run_concurrently
from shopmirror.sources.tables import Source, open_tables

# The eight tables of the live database.
CUSTOMERS = "shop_customers"
EMPLOYEES = "shop_employees"
OFFICES = "shop_offices"
ORDER_LINES = "shop_orderdetails"
ORDERS = "shop_orders"
PAYMENTS = "shop_payments"
PRODUCT_LINES = "shop_product_lines"
PRODUCTS = "shop_products"

# Earlier extracts of five live tables, and the changelog of subsequent order changes.
OLD_CUSTOMERS = "snap_customers"
OLD_EMPLOYEES = "snap_employees"
OLD_ORDER_LINES = "snap_orderdetails"
OLD_ORDERS = "snap_orders"
OLD_PRODUCT_LINES = "snap_product_lines"
ORDER_CHANGES = "order_changes"
EXTRACTS = {
    ORDER_LINES: OLD_ORDER_LINES,
    ORDERS: OLD_ORDERS,
    PRODUCT_LINES: OLD_PRODUCT_LINES,
}
# These extracts predate schema changes to their live tables.
OUTDATED_EXTRACTS = {CUSTOMERS: OLD_CUSTOMERS, EMPLOYEES: OLD_EMPLOYEES}

# Logical primary keys. The database enforces them on all tables except order lines and payments.
PRIMARY_KEYS = {
    CUSTOMERS: ["customer_number"],
    EMPLOYEES: ["employee_number"],
    OFFICES: ["office_code"],
    ORDER_LINES: ["order_number", "product_code"],
    ORDERS: ["order_number"],
    PAYMENTS: ["customer_number", "check_number"],
    PRODUCT_LINES: ["product_line"],
    PRODUCTS: ["product_code"],
}
LIVE_TABLES = tuple(PRIMARY_KEYS)
SALES_TABLES = (ORDERS, ORDER_LINES, PRODUCTS, PRODUCT_LINES)

# (table, column, referenced table). The database does not enforce these constraints.
FOREIGN_KEYS = [
    (CUSTOMERS, "sales_rep_employee_number", EMPLOYEES),
    (EMPLOYEES, "office_code", OFFICES),
    (EMPLOYEES, "reports_to", EMPLOYEES),
    (ORDER_LINES, "order_number", ORDERS),
    (ORDER_LINES, "product_code", PRODUCTS),
    (ORDERS, "customer_number", CUSTOMERS),
    (PAYMENTS, "customer_number", CUSTOMERS),
    (PRODUCTS, "product_line", PRODUCT_LINES),
]

# Default report parameters.
CANCELLED = "Cancelled"
SHIPPED = "Shipped"
REPORT_YEAR = 2005
ROSTER_OFFICE = "5"


def _table(name: str) -> property:
    return property(lambda shop: shop[name])


class Shop:
    """Lazy access to the shop's tables in a source. Each table is opened once, on first use.

    Opening a table fetches its schema, so jobs that use many tables can list them in ``preload``
    to open them concurrently.
    """

    customers = _table(CUSTOMERS)
    employees = _table(EMPLOYEES)
    offices = _table(OFFICES)
    order_lines = _table(ORDER_LINES)
    orders = _table(ORDERS)
    payments = _table(PAYMENTS)
    product_lines = _table(PRODUCT_LINES)
    products = _table(PRODUCTS)
    old_order_lines = _table(OLD_ORDER_LINES)
    old_orders = _table(OLD_ORDERS)
    old_product_lines = _table(OLD_PRODUCT_LINES)
    order_changes = _table(ORDER_CHANGES)

    def __init__(
        self, spark: SparkSession, source: Source, preload: Iterable[str] = ()
    ):
        self._source = open_tables(spark, source)
        self._opened = run_concurrently(
            spark, lambda table: self._source[table], preload
        )

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self._source[table]
        return self._opened[table]

    @property
    def listed_products(self) -> DataFrame:
        """Products whose product line exists. Product line reports include only these."""
        return self.products.join(self.product_lines, "product_line", "left_semi")
