"""A small edge-case shop dataset: nulls, duplicates, ties, orphaned foreign keys and extreme values.

All names and addresses are synthetic test data, and the malformed ones are intentional.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

LEAST, GREATEST = -(2**63), 2**63 - 1

ORDER_NUMBERS = [LEAST, GREATEST, *range(-3, 150)]
CUSTOMER_NUMBERS = [LEAST, *range(12)]
EMPLOYEE_NUMBERS = [GREATEST, *range(-2, 40)]
OFFICE_CODES = ["5", "05", "5 ", "14", ""]
LINE_NAMES = ["Kites", "kites", "Kites ", "", "からくり", "😀", "\uffff"]
PRODUCT_CODES = [
    "",
    "a",
    "A",
    "a ",
    "😀",
    "\uffff",
    *[f"P{number}" for number in range(14)],
]

TEXT = pa.string(), [
    None,
    "",
    " ",
    "x",
    "X",
    "É",
    "E\u0301",
    "ß",
    'it\'s\n"so"',
    "long " * 4000,
]
COUNTRY = pa.string(), [None, "", "Japan", "Japan", "japan", "😀", "\uffff"]
STATUS = pa.string(), [
    None,
    "",
    "shipped",
    "Cancelled ",
    *["Shipped"] * 5,
    *["Cancelled"] * 3,
]
QUANTITY = pa.int32(), [None, 0, -1, 1, 1, 2, 2**31 - 1, -(2**31)]
AMOUNTS = ["0.00", "0.01", "-5.50", "10.00", "10.00", "99999999.99"]
MONEY = pa.decimal128(10, 2), [None, *map(Decimal, AMOUNTS)]
DAYS = [
    "0001-01-01",
    "1582-10-10",
    "2004-02-29",
    "2004-12-31",
    "2006-01-01",
    "9999-12-31",
]
DAYS += ["2005-01-01", "2005-02-28", "2005-07-01", "2005-12-31"] * 2
DAY = pa.date32(), [None, *map(date.fromisoformat, DAYS)]
EMAILS = [None, "", "@", "@x.example", "nobody", "a@", "ab@x.example", "abc@x.example"]
EMAILS += [
    "axc@x.example",
    "shop@shop.example",
    "a@b@c",
    "a\nb\n@x\n",
    "😀e\u0301😀@x.example",
]
EMAILS += ["oldshop.example@oldshop.example", "x@oldshopXexample", " a @x.example "]


def _reference(data_type, parent_keys, orphan_key):
    return data_type, [None, orphan_key, *parent_keys]


ORDER = {
    "order_number": (pa.int64(), ORDER_NUMBERS),
    "order_date": DAY,
    "required_date": DAY,
    "shipped_date": DAY,
    "status": STATUS,
    "comments": TEXT,
    "customer_number": _reference(pa.int64(), CUSTOMER_NUMBERS, 99),
}
ORDER_LINE = {
    "order_number": (pa.int64(), [999, *ORDER_NUMBERS, *[7] * 60]),
    "product_code": _reference(pa.string(), PRODUCT_CODES, "unknown"),
    "quantity_ordered": QUANTITY,
    "price_each": MONEY,
    "order_line_number": (pa.int32(), [None, 1, 1, 2]),
}
CUSTOMER = {
    "customer_number": (pa.int64(), CUSTOMER_NUMBERS),
    **dict.fromkeys(["customer_name", "phone", "city", "postal_code"], TEXT),
    "country": COUNTRY,
    "sales_rep_employee_number": _reference(pa.int64(), EMPLOYEE_NUMBERS, 99),
    "credit_limit": MONEY,
}
EMPLOYEE = {
    "employee_number": (pa.int64(), EMPLOYEE_NUMBERS),
    **dict.fromkeys(["last_name", "first_name", "extension"], TEXT),
    "email": (pa.string(), EMAILS),
    "office_code": _reference(pa.string(), [*OFFICE_CODES, "5", "5"], "99"),
    "reports_to": _reference(pa.int64(), EMPLOYEE_NUMBERS, 99),
    "job_title": (pa.string(), [None, "Sales Rep", "Sales Rep", "sales rep"]),
}
OFFICE = {
    "office_code": (pa.string(), OFFICE_CODES),
    **dict.fromkeys(["city", "phone", "address_line1", "address_line2"], TEXT),
    "country": COUNTRY,
    "postal_code": TEXT,
}
PAYMENT = {
    "customer_number": _reference(pa.int64(), CUSTOMER_NUMBERS, 99),
    "check_number": (pa.string(), [None, "", "a", "A", "b"]),
    "payment_date": DAY,
    "amount": MONEY,
}
PRODUCT = {
    "product_code": (pa.string(), PRODUCT_CODES),
    "product_name": TEXT,
    "product_line": _reference(pa.string(), LINE_NAMES, "Retired"),
    "product_description": TEXT,
    "quantity_in_stock": QUANTITY,
    "buy_price": MONEY,
    "list_price": MONEY,
}
PRODUCT_LINE = {
    "product_line": (pa.string(), LINE_NAMES),
    "text_description": TEXT,
    "html_description": TEXT,
    "image": (pa.binary(), [None, b"", b"\x00", b"\x00\xff"]),
}
# Daylight saving time in New York skipped the hour from 02:00 on 2006-04-02.
TIMESTAMPS = [
    "2006-04-02 02:30",
    "2006-04-02 03:00",
    "2006-04-15 23:59:59.999999",
    "2006-04-16",
]
CHANGE = {
    "change_id": (pa.int64(), [LEAST, GREATEST, *range(-20, 140)]),
    "changed_at": (
        pa.timestamp("us"),
        [*map(datetime.fromisoformat, [*TIMESTAMPS, "2006-04-30"])],
    ),
    "published_at": (pa.timestamp("us"), [None]),
    "op": (pa.string(), ["I", "U", "U", "U", "D", "D", "d"]),
    **ORDER,
    "order_number": (pa.int64(), [777, 778, *ORDER_NUMBERS[:25], *[7] * 12]),
}
DELAYS = [timedelta(seconds=seconds) for seconds in (-1, 0, 600, 600.000001, 10**6)]


def generate_edge_case_tables(seed: int) -> dict[str, pa.Table]:
    """Generate all 14 tables. Only primary key and NOT NULL constraints are guaranteed to hold."""
    rng = Random(seed)

    def generate_row(spec):
        return {name: rng.choice(values) for name, (_, values) in spec.items()}

    def generate_row_per_key(spec):
        key, (_, values) = next(iter(spec.items()))
        return [generate_row(spec) | {key: value} for value in values]

    def with_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 4)
        return rng.sample(rows, len(rows))

    def perturb_rows(rows, spec):
        """Sample about 90% of the rows and regenerate one column value in some of them."""
        sampled_rows = [dict(row) for row in rows if rng.random() < 0.9]
        for row in rng.sample(sampled_rows, len(sampled_rows) // 6 + 1):
            name = rng.choice(list(spec)[1:])
            row[name] = generate_row(spec)[name]
        return sampled_rows

    def to_table(rows, spec):
        return pa.Table.from_pylist(
            rows, pa.schema({name: spec[name][0] for name in spec})
        )

    orders = generate_row_per_key(ORDER)
    product_lines = generate_row_per_key(PRODUCT_LINE)
    order_lines = with_duplicates([generate_row(ORDER_LINE) for _ in range(500)])
    changes = generate_row_per_key(CHANGE)
    orders_by_number = {order["order_number"]: order for order in orders}
    for change in changes:
        change["published_at"] = change["changed_at"] + rng.choice(DELAYS)
        if rng.random() < 0.5:
            change |= orders_by_number.get(change["order_number"], {})

    tables = {
        "shop_customers": to_table(generate_row_per_key(CUSTOMER), CUSTOMER),
        "shop_employees": to_table(generate_row_per_key(EMPLOYEE), EMPLOYEE),
        "shop_offices": to_table(generate_row_per_key(OFFICE), OFFICE),
        "shop_orderdetails": to_table(
            perturb_rows(order_lines, ORDER_LINE), ORDER_LINE
        ),
        "shop_orders": to_table(perturb_rows(orders, ORDER), ORDER),
        "shop_payments": to_table(
            with_duplicates([generate_row(PAYMENT) for _ in range(50)]), PAYMENT
        ),
        "shop_product_lines": to_table(
            perturb_rows(product_lines, PRODUCT_LINE), PRODUCT_LINE
        ),
        "shop_products": to_table(generate_row_per_key(PRODUCT), PRODUCT),
        "snap_orderdetails": to_table(
            perturb_rows(order_lines, ORDER_LINE), ORDER_LINE
        ).select([0, 4, 1, 3, 2]),
        "snap_orders": to_table(perturb_rows(orders, ORDER), ORDER),
        "snap_product_lines": to_table(
            perturb_rows(product_lines, PRODUCT_LINE), PRODUCT_LINE
        ),
        "order_changes": to_table(with_duplicates(changes), CHANGE),
    }
    customers = perturb_rows(tables["shop_customers"].to_pylist(), CUSTOMER)
    customers.append(generate_row(CUSTOMER) | {"customer_number": 99})
    employees = perturb_rows(tables["shop_employees"].to_pylist(), EMPLOYEE)
    employees.append(generate_row(EMPLOYEE) | {"employee_number": 99})
    for employee in employees:
        employee["office_code"] = (
            int(employee["office_code"]) if employee["office_code"] else None
        )
    employee_snapshot = to_table(
        employees, EMPLOYEE | {"office_code": (pa.int32(), [])}
    )
    return tables | {
        "snap_customers": to_table(customers, CUSTOMER).drop_columns("postal_code"),
        "snap_employees": employee_snapshot.rename_columns({"job_title": "title"}),
    }


def write_tables(tables: dict[str, pa.Table], folder: Path) -> str:
    folder.mkdir(exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
