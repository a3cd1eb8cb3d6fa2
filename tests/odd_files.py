"""Synthetic raw files covering each file layout, including deliberately malformed input."""

import json

from assaylake.schemas import ORDER_FIELDS, PRODUCT_FIELDS
from tests.frames import order, product


def _order(order_id: object, **overrides) -> dict:
    return {name: order(order_id)[name] for name in ORDER_FIELDS} | overrides


def _product(product_id: object, **overrides) -> dict:
    return {name: product(product_id)[name] for name in PRODUCT_FIELDS} | overrides


def _lines(*records: dict | str, ending: str = "\n") -> str:
    lines = (
        record if isinstance(record, str) else json.dumps(record, ensure_ascii=False)
        for record in records
    )
    return ending.join(lines) + ending


_ORDERS_PREFIX = "raw/orders/load_date=2026-05-01"
_PRODUCTS_PREFIX = "raw/products/load_date=2026-05-02"

EDGE_CASE_FILES = {
    f"{_ORDERS_PREFIX}/lines.json": _lines(
        _order("F1"), _order("F2", product_id="P2"), _order("F1"), _order("O3")
    ),
    f"{_ORDERS_PREFIX}/crlf.JSON": _lines(
        "", _order("F3"), " \t", _order("F4", order_status=" Pending "), ending="\r\n"
    ),
    f"{_ORDERS_PREFIX}/numbers.json": _lines(
        _order("F5", quantity="3", unit_price="4.5"),
        _order("F6", quantity=3.0, unit_price=7),
        _order("F7", quantity=2**40, unit_price=1e3),
        _order("F8", quantity=2**70, unit_price=True),
        _order("F9", quantity=None, unit_price="NaN"),
        _order("F10", quantity=[1], unit_price={"net": 1}),
        '{"order_id": "F11", "quantity": 1e2, "unit_price": 1.5E2}',
        '{"order_id": "F12", "quantity": -0, "unit_price": 0.1234567890123456789}',
    ),
    f"{_ORDERS_PREFIX}/broken.json": _lines(
        _order("F13", note={"tags": ["a", "b"]}, Quantity=9),
        '{"order_id": "F14", "quantity": 1',
        '{"order_id": "F15"} trailing',
        '{"order_id": "F16"},{"order_id": "F17"}',
        '[{"order_id": "F18"}]',
        "{'order_id': 'F19'}",
        "17",
        "null",
        "{}",
        _order('F"20\\', customer_id="", order_status="a\N{LINE SEPARATOR}b"),
    ),
    f"{_ORDERS_PREFIX}/indented (1).json": json.dumps(
        [_order("F21"), _order("F22", order_date="2026-02-20 23:59:59")], indent=2
    ),
    f"{_ORDERS_PREFIX}/one+line.json": "\n  " + json.dumps([_order("F23"), {}]),
    f"{_ORDERS_PREFIX}/100%.json": json.dumps(
        _order("F24", gift=True), indent=4
    ).replace("\n", "\r\n"),
    f"{_ORDERS_PREFIX}/cut_süd.json": json.dumps(
        [_order("F25"), _order("F26")], indent=2
    )[:-30],
    f"{_ORDERS_PREFIX}/mixed.json": json.dumps([_order("F27"), 4]),
    f"{_ORDERS_PREFIX}/holes.json": json.dumps([_order("F28"), None]),
    f"{_ORDERS_PREFIX}/two.json": json.dumps(_order("F29"), indent=1)
    + "\n"
    + json.dumps(_order("F30"), indent=1),
    f"{_ORDERS_PREFIX}/none.json": "[]",
    f"{_ORDERS_PREFIX}/empty.json": "",
    f"{_ORDERS_PREFIX}/blank.csv": " \r\n\n",
    f"{_ORDERS_PREFIX}/plain.csv": _lines(
        "",
        ",".join(ORDER_FIELDS),
        "F31,C1,P1,2026-03-02 10:00:00,007,2.50,completed",
        'F32," C,2 ","P""3",2026-03-02 10:00:00,1.5,abc,',
        "",
        'F33,"",P1,2026-03-02 10:00:00,-2,-3,\\N,spare',
        "F34,C1",
        ",".join(ORDER_FIELDS),
        ",,,,,,",
        ending="\r\n",
    ),
    f"{_ORDERS_PREFIX}/reordered.CSV": 'unit_price,gift,"order_id",Quantity\n3,TRUE,F35,1\n4.25,false,F36,2',
    f"{_ORDERS_PREFIX}/header.csv": "order_id,quantity\n",
    f"{_ORDERS_PREFIX}/_hidden.json": _lines(_order("F37")),
    f"{_ORDERS_PREFIX}/a%20b:c[1]{{x}}*.json": _lines(_order("F38")),
    f"{_ORDERS_PREFIX}/notes.txt": _lines(_order("F39")),
    f"{_ORDERS_PREFIX}/folder/": "",
    "raw/orders/load_date=2026-02-30/load_date=2026-05-03/lines.json": _lines(
        _order("F2", quantity=5)
    ),
    "raw/orders/manual/.json": _lines(_order("F40", product_id="P9")),
    "raw/products/orders/both.json": _lines(_order("F41")),
    "raw/orders/manual/.json/inside a file.json": _lines(_order("F44")),
    "/_tmp/../orders//" + "ü" * 150 + ".json": _lines(_order("F45")),
    "raw/Orders/upper.json": _lines(_order("F42")),
    "orders/top.json": _lines(_order("F43")),
    f"{_PRODUCTS_PREFIX}/lines.json": _lines(
        _product("P1"), _product("P2", brand=""), _product("P1", brand="Birch"), "{"
    ),
    f"{_PRODUCTS_PREFIX}/array.json": json.dumps(
        [_product("P2", product_name="Crème \U0001f375"), _product(None)], indent=2
    ),
    f"{_PRODUCTS_PREFIX}/list.csv": 'brand,product_id,product_name,category\n"Elm, Oak",P9,"12"" Pan\\",Kitchen\n,P4, ,x"y\n',
}
