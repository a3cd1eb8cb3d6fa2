"""Generate small input tables from a fixed seed, using low-cardinality keys and edge-case values to force ties.

All rows are synthetic, including the model responses, and much of the text is deliberately corrupted.
"""

import json
from datetime import UTC, date, datetime, timedelta
from math import inf, nan
from random import Random
from urllib.parse import quote_plus

from assaylake import schemas
from assaylake.operators.scd import OPEN_END
from tests.frames import order
from tests.odd_files import EDGE_CASE_FILES

BUCKET = "landing.example"

_BLANKS = [None, "", "  "]
# U+FF21 sorts before U+1F375 by code point, but after it by UTF-16 code unit.
_EDGE_CASE_STRINGS = ["\t", " ", "Ａ", "\U0001f375", "it's", "NULL"]
_EDGE_CASE_TIMESTAMPS = [
    *_BLANKS,
    "2026-03-02",
    " 2026-03-02T10:00:00.250Z ",
    "2026-03-02 10:00:00\n",
    "02/03/2026 10:30",
    "31/02/2026 10:30",
    "2026-02-30 10:00:00",
    "2026-03-02 24:00:00",
    "2026-03-02 10:00:60",
    "2026-3-2 9:00:00",
    "2026-03-08 02:30:00",
    "1500-01-01 00:00:00",
]


class _RandomDataGenerator(Random):
    def mostly(self, default: object, *edge_cases: object) -> object:
        return self.choice(edge_cases) if self.random() < 0.12 else default

    def key(self, prefix: str, cardinality: int) -> str:
        """Sample one of `cardinality` IDs, skewed so that a third of samples go directly to the first ID."""
        return f"{prefix}{0 if self.random() < 1 / 3 else self.randrange(cardinality)}"

    def day(self, start_date: date, count: int, step_days: int = 1) -> date:
        return start_date + timedelta(self.randrange(count) * step_days)

    def instant(self, start_date: date, count: int, step_seconds: float) -> datetime:
        start = datetime(start_date.year, start_date.month, start_date.day, tzinfo=UTC)
        return start + timedelta(seconds=self.randrange(count) * step_seconds)

    def damaged_json(self, fields: dict, **json_options) -> str:
        """Serialize `fields` as JSON, occasionally corrupting a field or the document structure."""
        name = self.choice(list(fields))
        remaining_fields = {
            other: value for other, value in fields.items() if other != name
        }
        text = json.dumps(
            self.mostly(
                fields, remaining_fields, fields | {name: None}, fields | {name: 1.5}
            ),
            **json_options,
        )
        fenced_json = f"```json\n{text}\n```"
        return self.mostly(
            text,
            text[:-2],
            f"[{text}]",
            f"{text} more",
            fenced_json,
            f"\n {text}\t",
            "",
            "7",
        )

    def lineage(self) -> dict:
        return {
            "source_file_name": self.choice(["a.json", "B.csv", "é.json"]),
            "ingestion_timestamp": self.instant(date(2026, 4, 9), 6, 8 * 3600)
            + timedelta(microseconds=self.mostly(0, -1)),
            "pipeline_run_id": self.key("run_", 20),
            "load_date": self.mostly(self.day(date(2026, 4, 8), 4), None),
        }

    def attributes(self) -> dict:
        return {
            "product_name": self.mostly(
                self.key("Kettle ", 60), " KETTLE  3", "UNKNOWN", *_EDGE_CASE_STRINGS
            ),
            "category": self.choice(["Kitchen", "kitchen", "Garden ", "UNKNOWN"]),
            "brand": self.choice(["Ash", "ASH", "Ñolm", "ñolm", "Elm"]),
        }


def _make_bronze_order(rng: _RandomDataGenerator) -> dict:
    return rng.lineage() | {
        "order_id": rng.mostly(
            rng.key("O", 300), " O1", "o1", *_BLANKS, *_EDGE_CASE_STRINGS
        ),
        "customer_id": rng.mostly(rng.key("C", 10), *_BLANKS, *_EDGE_CASE_STRINGS),
        "product_id": rng.mostly(
            rng.key("P", 90), " P1", "p2", *_BLANKS, *_EDGE_CASE_STRINGS
        ),
        "order_date": rng.choice(
            [f"2026-03-0{rng.randint(1, 3)} 23:59:59"] * 3
            + [rng.choice(_EDGE_CASE_TIMESTAMPS)]
        ),
        "quantity": rng.mostly(rng.randint(1, 3), None, 0, -1, 2**31 - 1, 2**31),
        "unit_price": rng.mostly(
            rng.randint(1, 9) / 4, None, 0.0, -0.0, -1.0, nan, inf, -inf
        ),
        "order_status": rng.mostly(
            "completed", " Pending ", "CANCELLED", "shipped", "pending\t", *_BLANKS
        ),
    }


def _make_passing_run() -> list[dict]:
    """Build a final run that narrowly avoids a quality alert and reuses order IDs from the failing runs."""
    lineage = {"pipeline_run_id": "sound", "load_date": date(2026, 4, 12)}
    order_ids = ["O0", "O1", *(f"S{i}" for i in range(38))]
    return [
        order(order_id, order_date=f"2026-03-{i % 20 + 1:02d} 10:00:00", **lineage)
        for i, order_id in enumerate(order_ids)
    ]


def _make_bronze_product(rng: _RandomDataGenerator) -> dict:
    fields = rng.attributes() | {
        "product_id": rng.mostly(rng.key("P", 80), "p1 ", *_EDGE_CASE_STRINGS)
    }
    return rng.lineage() | {
        name: rng.mostly(value, value, *_BLANKS) for name, value in fields.items()
    }


def _make_silver_order(rng: _RandomDataGenerator) -> dict:
    order_date = rng.choice(
        [date(2025, 12, 29), date(2026, 1, 26), date(2026, 2, 8), date(2026, 2, 15)]
    )
    order_date += timedelta(rng.choice([0, 6, 7, 13]))
    nullable_fields = {
        "order_id": rng.key("S", 400),
        "order_timestamp": rng.instant(order_date, 2, 3600),
        "order_date": order_date,
        "quantity": rng.mostly(rng.randint(1, 3), 0, -2, 2**31 - 1),
        "unit_price": rng.mostly(
            rng.randint(4, 8) / 4, 0.0625, 15.0, 500.0, 0.0, -1.0, nan, inf
        ),
        "order_amount": rng.mostly(
            rng.randint(1, 40) / 4, 0.0, -0.25, rng.mostly(1.0, nan, inf)
        ),
        "order_status": rng.choice(["completed", "pending", "cancelled", "Completed"]),
        "load_date": order_date + timedelta(rng.mostly(0, -1, 1, 7)),
    }
    non_null_fields = {
        "customer_id": rng.mostly(rng.key("C", 30), "", *_EDGE_CASE_STRINGS),
        "product_id": rng.mostly(rng.key("P", 30), " P1", "", *_EDGE_CASE_STRINGS),
        "pipeline_run_id": rng.key("run_", 50),
    }
    attributes = rng.mostly(
        rng.attributes(), dict.fromkeys(schemas.PRODUCT_ATTRIBUTES, "UNKNOWN")
    )
    return (
        non_null_fields
        | attributes
        | {
            name: rng.mostly(value, value, value, None)
            for name, value in nullable_fields.items()
        }
    )


def _make_product_version(rng: _RandomDataGenerator) -> dict:
    end_date = rng.choice([OPEN_END, rng.day(date(2026, 1, 5), 8, 7)])
    return rng.attributes() | {
        "product_id": rng.mostly(rng.key("P", 35), *_EDGE_CASE_STRINGS),
        "effective_date": rng.day(date(2025, 12, 29), 6, 7),
        "end_date": end_date,
        "is_current": rng.mostly(end_date == OPEN_END, True, False),
    }


def _make_arrival_event(rng: _RandomDataGenerator, event_id: int) -> dict:
    def make_record() -> object:
        encoded_key = quote_plus(rng.choice(list(EDGE_CASE_FILES)), "/=")
        key = rng.mostly(
            encoded_key, "raw/orders/5%+x%zz%2.json", "raw/orders/a.csv%0A"
        )
        s3_entity = {
            "bucket": {"name": rng.mostly(BUCKET, "other.example")},
            "object": {"key": key},
        }
        return rng.mostly(
            {"s3": s3_entity},
            {"s3": s3_entity | {"object": {}}},
            {"s3": s3_entity | {"bucket": None}},
            {},
            None,
            3,
        )

    notification = {
        "Records": rng.mostly(
            [make_record() for _ in range(rng.randrange(4))], None, "none"
        )
    }
    return {
        "event_id": event_id,
        "event_time": rng.instant(date(2026, 3, 8), 40, 900.000125),
        "payload": rng.mostly(rng.damaged_json(notification), None),
    }


def _make_queue_batch(rng: _RandomDataGenerator, batch_id: int) -> dict:
    def make_message() -> dict | None:
        # The (path, run ID) pairs (`a`, `run_1`) and (`arun_`, `1`) collide on execution name.
        path, run_id = rng.mostly(
            (rng.choice(["a", "A ", "", "ü"]), rng.key("run_", 25)), ("arun_", "1")
        )
        request = {
            "source_file_path": path,
            "entity_type": rng.choice(["orders", "?"]),
            "pipeline_run_id": run_id,
        }
        return rng.mostly(
            {"message_id": rng.key("m", 9), "body": rng.damaged_json(request)}, None, {}
        )

    records = [make_message() for _ in range(rng.randrange(8))]
    return {
        "batch_id": batch_id,
        "received_at": rng.instant(date(2026, 4, 9), 9, 20000.5),
        "records": records,
    }


def _make_landing_queue_batch(rng: _RandomDataGenerator, batch_id: int) -> dict:
    def make_message() -> dict:
        key = rng.choice(list(EDGE_CASE_FILES))
        request = {
            "source_file_path": f"s3://{rng.mostly(BUCKET, 'other')}/{key}",
            "entity_type": rng.mostly(
                "products" if "/products/" in key else "orders",
                "products",
                "Orders",
                None,
            ),
            "file_type": rng.mostly(key.rpartition(".")[2], " json", "xml", None),
            "pipeline_run_id": rng.key("run_", 3),
        }
        return {
            "message_id": rng.key("m", 9),
            "body": rng.mostly(json.dumps(request), "{"),
        }

    records = [make_message() for _ in range(rng.randrange(8))]
    return {
        "batch_id": batch_id,
        "received_at": rng.instant(date(2026, 5, 1), 9, 60),
        "records": records,
    }


def _make_audit_document(
    rng: _RandomDataGenerator, object_key: str, run_id: str
) -> dict:
    raw_count = rng.mostly(200, 0)
    valid_count = raw_count * rng.choice([80, 94, 95, 100]) // 100
    audit = {
        "pipeline_run_id": rng.mostly(run_id, "run_0"),
        "raw_orders_count": raw_count,
        "valid_orders_count": rng.mostly(
            valid_count, valid_count, valid_count, str(valid_count), float(valid_count)
        ),
        "rejected_orders_count": raw_count - valid_count,
        "duplicate_orders_count": 0,
        "dq_score": rng.mostly(valid_count / 2, 0, 0, "99"),
        "top_rejection_reason": rng.choice(
            ["NONE", "NULL_QUANTITY", "DUPLICATE_ORDER_ID", ""]
        ),
        "load_date": rng.mostly(
            "2026-01-31", "2026-02-30", "2026-1-3", "2026-01-31T00:00:00"
        ),
    }
    content = rng.damaged_json(audit, indent=4)
    return {
        "object_key": object_key,
        "modified_at": rng.instant(date(2026, 1, 20), 12, 36 * 3600),
        "content": content,
    }


def _make_report_request(rng: _RandomDataGenerator, request_id: int) -> dict:
    return {
        "request_id": request_id,
        "requested_at": rng.instant(date(2026, 2, 1), 12, 150),
        "pipeline_run_id": rng.mostly(rng.key("run_", 65), None),
        "audit_json_key": rng.mostly(
            None, "", "nowhere.json", "gold/audit_rerun/run_3.json"
        ),
    }


def _make_analysis_response(rng: _RandomDataGenerator, response_id: int) -> dict:
    analysis = {name: f' "{name}"\n№{response_id} ' for name in schemas.ANALYSIS}
    analysis["priority"] = rng.mostly(rng.choice(["Low", "Medium", "High"]), "high", "")
    block = {"type": "text", "text": rng.damaged_json(analysis)}
    return {
        "response_id": response_id,
        "responded_at": rng.instant(date(2026, 2, 1), 14, 150)
        + timedelta(microseconds=rng.mostly(0, -1, 1)),
        "pipeline_run_id": rng.key("run_", 65),
        "body": rng.damaged_json(
            {
                "content": rng.mostly(
                    [block], [], [{}, block], [{"text": analysis}], block
                )
            }
        ),
    }


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = _RandomDataGenerator(seed)

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=len(rows) // 8)

    return {
        "landing_files": [
            {
                "object_key": key,
                "bucket": BUCKET,
                "modified_at": rng.instant(date(2026, 5, 1), 9, 60),
                "content": text,
            }
            for key, text in EDGE_CASE_FILES.items()
        ],
        "arrival_events": add_duplicates(
            [_make_arrival_event(rng, event_id) for event_id in range(150)]
        ),
        "queue_batches": [_make_queue_batch(rng, batch_id) for batch_id in range(60)],
        "bronze_orders": add_duplicates([_make_bronze_order(rng) for _ in range(900)])
        + _make_passing_run(),
        "bronze_products": add_duplicates(
            [_make_bronze_product(rng) for _ in range(250)]
        ),
        "silver_orders": add_duplicates([_make_silver_order(rng) for _ in range(700)]),
        "dim_product": add_duplicates([_make_product_version(rng) for _ in range(110)]),
        "audit_documents": [
            _make_audit_document(rng, f"gold/{folder}/run_{i}.json", f"run_{i}")
            for folder, num_runs in (("audit_json", 60), ("audit_rerun", 20))
            for i in range(num_runs)
        ],
        "report_requests": [
            _make_report_request(rng, request_id) for request_id in range(150)
        ],
        "analysis_responses": [
            _make_analysis_response(rng, response_id) for response_id in range(200)
        ],
        "landing_queue_batches": [
            _make_landing_queue_batch(rng, batch_id) for batch_id in range(60)
        ],
    }
