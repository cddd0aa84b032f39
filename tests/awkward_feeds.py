"""Small synthetic feed tables for testing edge cases.

Low-cardinality keys and values produce many ties and conflicts, timestamps cluster around hour and
year boundaries, and most lines are deliberately malformed.
"""

import json
import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from nodelens.rules import DEFAULT_RULES, EVENT_PHRASES
from nodelens.schemas import AUTHORIZATION_FIELDS, LINEAGE_FIELDS, TRANSACTION_FIELDS

NEW_YEAR = datetime(2026, 1, 1, tzinfo=timezone.utc)
NODES = (-1, 7, 7, 7, 2**40)

_TEXT = pa.string()
_NUMBER = pa.int64()
_TIME = pa.timestamp("us", "UTC")
_ARRAY_TYPES = {
    "access_list": pa.list_(_TEXT),
    "authorization_list": pa.list_(
        pa.struct(dict.fromkeys(AUTHORIZATION_FIELDS.values(), _TEXT))
    ),
}
_LINE_SCHEMA = {
    "node_id": _NUMBER,
    "file_path": _TEXT,
    "line_no": _NUMBER,
    "line_text": _TEXT,
}
_SHREDDED_SCHEMA = {
    "node_id": _NUMBER,
    **{
        name: _ARRAY_TYPES.get(name, _TEXT)
        for name in (*TRANSACTION_FIELDS.values(), *LINEAGE_FIELDS.values())
    },
}
SCHEMAS = {
    "pool_captures": {
        "node_id": _NUMBER,
        "captured_at": _TIME,
        **dict.fromkeys(("status_json", "content_json", "error_text"), _TEXT),
    },
    "pool_dump_lines": _LINE_SCHEMA,
    "shredded_txs": _SHREDDED_SCHEMA,
    "delegation_txs": _SHREDDED_SCHEMA,
    "shredded_snapshots": {
        "node_id": _NUMBER,
        "snapshot_timestamp": _TEXT,
        "pending_count": _NUMBER,
        "queued_count": _NUMBER,
        "original_source_file": _TEXT,
    },
    "trace_lines": _LINE_SCHEMA,
    "reason_rules": {"rule_no": _NUMBER, "needle": _TEXT, "metric_name": _TEXT},
    "memstats_responses": {
        "node_id": _NUMBER,
        "captured_at": _TIME,
        "body_text": _TEXT,
    },
    "memstats_files": {"node_id": _NUMBER, "file_name": _TEXT, "file_text": _TEXT},
}

_BAD_QUANTITIES = (
    None,
    "",
    "0x",
    "12",
    "0X1",
    " 0x1",
    "0x1\n",
    "0x8000000000000000",
    "0x1" + "0" * 16,
)
_BAD_TIMES = (
    None,
    "",
    "soon",
    "2025-02-30T00:00:00Z",
    "2025-12-31 23:00:00+00:00",
    "2025-12-31T23:00:00",
)
_JSON_NUMBERS = (0, 5, -3, 3.9, -3.9, 5.0, 1e3, 2**63)
_JSON_FIELD_VALUES = (
    *_JSON_NUMBERS,
    True,
    False,
    None,
    "12",
    "+12",
    "3.9",
    "true",
    "0x10",
    "",
    [1],
    {},
)
_NON_OBJECTS = (
    None,
    7,
    True,
    "",
    "lost",
    "{}",
    '{"a": {"1": {"hash": "0xbad"}}}',
    [],
    [{"hash": "0xbad"}],
)


def write_feeds(output_dir, tables):
    """Write every feed table as Parquet and return the directory path. Tables missing from ``tables`` are empty."""
    for name, columns in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), pa.schema(columns))
        pq.write_table(table, f"{output_dir}/{name}.parquet")
    return str(output_dir)


def generate_edge_case_tables(seed=0):
    """Generate rows for every feed table, keyed by table name."""
    generator = _FeedGenerator(seed)
    return {
        "pool_captures": [generator.capture() for _ in range(200)],
        "pool_dump_lines": [generator.dump_line(line_no) for line_no in range(1, 400)],
        "shredded_txs": [
            {"node_id": 7},
            *(generator.shredded_transaction() for _ in range(3000)),
        ],
        "shredded_snapshots": [
            {"node_id": 7},
            *(generator.summary() for _ in range(400)),
        ],
        "trace_lines": [generator.trace_line(line_no) for line_no in range(1, 5000)],
        "reason_rules": [rule._asdict() for rule in reversed(DEFAULT_RULES)],
        "memstats_responses": [generator.memory_response() for _ in range(200)],
        "memstats_files": [
            {"node_id": node_id, "file_name": name, "file_text": generator.memory_log()}
            for node_id in sorted(set(NODES))
            for name in (
                "memstats.log",
                "memstats.log.2.gz",
                "memstats.log.10",
                "memstats ü.gz",
                "Memstats.log",
            )
        ],
        "delegation_txs": [generator.revoking_transaction() for _ in range(600)],
    }


class _FeedGenerator(random.Random):
    def revoking_transaction(self):
        row, zeros = self.shredded_transaction(), "0" * 40
        for authorization in filter(None, row.get("authorization_list") or []):
            near_misses = [f"0X{zeros}", f"0x{zeros}\n", "0x0", None]
            authorization["address"] = self.choice(
                [f"0x{zeros}", "0x" + "aB" * 20, *near_misses]
            )
        return row

    def mostly(self, default, edge_cases, probability=0.1):
        return self.choice(edge_cases) if self.random() < probability else default

    def moment(self):
        """Return a random timestamp near an hour boundary, aligned to ten seconds."""
        hour_offset = self.choice((-240, -24, -1, 0, 0, 0, 0, 3))
        return NEW_YEAR + timedelta(
            hours=hour_offset, seconds=10 * round(self.gauss(0, 12))
        )

    def spelled(self, timestamp):
        return timestamp.astimezone(
            timezone(timedelta(minutes=self.choice((0, 0, 0, 330, -300))))
        ).isoformat()

    def poll_time(self):
        return self.moment() + timedelta(
            microseconds=self.mostly(0, (1, 500_000), 0.05)
        )

    def poll_text(self):
        text = self.spelled(self.poll_time())
        return self.mostly(self.choice((text, text.replace("+00:00", "Z"))), _BAD_TIMES)

    def quantity(self, *values):
        value = self.choice(values)
        return self.mostly(
            self.choice((f"0x{value:x}", f"0x{value:020X}")), _BAD_QUANTITIES
        )

    def address(self, cardinality):
        value = 0xABC0 + self.randrange(cardinality)
        return self.mostly(self.choice((f"0x{value:x}", f"0x{value:X}")), (None,))

    def damaged(self, text):
        truncated = text[: self.randrange(len(text))]
        single_quoted = text.replace('"', "'")
        return self.mostly(
            text,
            (
                truncated,
                single_quoted,
                text + text,
                text + " x",
                f" \t{text} ",
                f"[{text}]",
                "null",
                "",
            ),
            0.25,
        )

    def some_of(self, fields):
        return {name: value for name, value in fields.items() if self.random() < 0.92}

    def figure(self, default):
        return self.mostly(default, _JSON_FIELD_VALUES, 0.2)

    def authorization(self):
        fields = (
            self.quantity(0, 1, 5),
            self.address(6),
            self.quantity(1),
            "0x1",
            self.choice(("0xa", "0xA")),
            "0xb",
        )
        return self.mostly(dict(zip(AUTHORIZATION_FIELDS.values(), fields)), (None,))

    def transaction(self):
        return {
            "tx_hash": self.mostly(
                f"0x{int(self.expovariate(1 / 25)):x}", (None, "0xA"), 0.03
            ),
            "from_address": self.address(8),
            "to_address": self.address(12),
            "gas": self.quantity(21_000, 50_000, 900_000),
            "gas_price": self.quantity(0, 7, 9),
            "max_fee_per_gas": self.mostly(
                self.quantity(0, 5, 300, 70_000, 2**63 - 1), (None,), 0.3
            ),
            "max_priority_fee_per_gas": self.quantity(
                0, 1, 1, 16, 17, 255, 256, 2**63 - 1
            ),
            "nonce": self.quantity(0, 1, 2, 4, 4094, 4095, 4096, 4098, 2**63 - 1),
            "input_data": self.choice(
                (
                    None,
                    "",
                    "0",
                    "0x",
                    "0xabc",
                    "äöü€",
                    "0x" + "ab" * self.randrange(300),
                )
            ),
            "value_hex": self.quantity(0, 10**18, 2**255, 2**256 - 1, 2**256),
            "type_hex": self.quantity(0, 2, 4, 4, 4, 4, 2**32 + 4),
            "chain_id": self.quantity(1),
            "authorization_list": self.mostly(
                [self.authorization() for _ in range(self.randrange(4))], (None,)
            ),
        }

    def shredded_transaction(self):
        status = self.mostly(
            self.choice(("pending", "pending", "queued")), (None, "Pending"), 0.05
        )
        lineage = {
            "snapshot_timestamp": self.poll_text(),
            "original_source_file": "/a.log",
            "pool_status": status,
        }
        return {"node_id": self.choice(NODES), **self.transaction(), **lineage}

    def summary(self):
        counts = {
            name: self.mostly(self.randrange(4), (None, -1))
            for name in ("pending_count", "queued_count")
        }
        return {
            "node_id": self.choice(NODES),
            "snapshot_timestamp": self.poll_text(),
            **counts,
        }

    def raw_transaction(self):
        row = self.transaction()
        body = {
            json_key: row[column]
            for json_key, column in TRANSACTION_FIELDS.items()
            if column in row
        }
        authorizations = body["authorizationList"] or []
        raw_authorizations = [
            fields and dict(zip(AUTHORIZATION_FIELDS, fields.values()))
            for fields in authorizations
        ]
        body["authorizationList"] = self.mostly(
            raw_authorizations, (None, "none", {}, [7, {"address": "0xd"}]), 0.05
        )
        body["accessList"] = self.mostly(
            [{"address": "0x1", "storageKeys": []}, None], (None, 3), 0.05
        )
        body["Note"] = self.mostly(
            "x", ('{"a":"{b"}', "\\", "\u0000", "é ", {"deep": [":", "{"]}), 0.05
        )
        return self.mostly(self.some_of(body), ({}, *_NON_OBJECTS), 0.08)

    def pool(self):
        def generate_nonce_map():
            return {
                str(nonce): self.raw_transaction() for nonce in range(self.randrange(3))
            }

        def generate_sender_map():
            return {
                f"0x{index}": self.mostly(generate_nonce_map(), _NON_OBJECTS)
                for index in range(self.randrange(3))
            }

        statuses = self.mostly(
            ("pending", "queued"), (("queued", "Pending", "pending"), ())
        )
        return {
            status: self.mostly(generate_sender_map(), _NON_OBJECTS)
            for status in statuses
        }

    def dump_line(self, line_no):
        pool = self.pool()
        payload = self.mostly(
            self.choice((pool, pool, self.damaged(json.dumps(pool)))),
            (*_NON_OBJECTS, "7", "[]"),
        )
        record = {
            "timestamp": self.poll_text(),
            "pending_count": self.figure(3),
            "queued_count": self.figure(1),
        }
        record = self.some_of({**record, "snapshot": payload}) | self.mostly(
            {}, ({"error": ""}, {"error": None})
        )
        dated_names = (
            "2025-12-31.log",
            "2026-1-1.log.1.gz",
            "2026-01-01.a.b.c",
            "2025-02-30.log",
        )
        name = self.choice((*dated_names, "a b.log", "a_b.log", "ü=%:.gz"))
        text = self.damaged(json.dumps(record, ensure_ascii=self.random() < 0.5))
        return {
            "node_id": self.choice(NODES),
            "file_path": f"/dumps/{name}",
            "line_no": line_no,
            "line_text": text,
        }

    def capture(self):
        status = self.some_of(
            {"pending": self.figure("0x1f"), "queued": self.figure("2")}
        )
        return {
            "node_id": self.choice(NODES),
            "captured_at": self.poll_time(),
            "status_json": self.mostly(self.damaged(json.dumps(status)), (None,), 0.03),
            "content_json": self.mostly(
                self.damaged(json.dumps(self.pool(), indent=self.choice((None, 1)))),
                (None,),
            ),
            "error_text": self.mostly(None, ("", 'two\r\n"lines" ü')),
        }

    def trace_line(self, line_no):
        event_time = self.moment() + timedelta(milliseconds=self.mostly(0, (1, 9999)))
        timestamp = (
            f"[{event_time:%m-%d|%H:%M:%S}.{event_time.microsecond // 1000:03d}]"
        )
        timestamp = self.mostly(
            timestamp,
            ("", "[02-30|10:00:00.000]", "[12-31|24:00:00.000]", timestamp[:-2] + "]"),
            0.05,
        )
        phrases = [*EVENT_PHRASES.values(), "Imported block"]
        phrase = self.mostly(
            phrases[0], (*phrases, "; ".join(self.sample(phrases, 2))), 0.4
        )
        error_text = " or ".join(
            rule.needle for rule in self.sample(DEFAULT_RULES, self.randint(1, 2))
        )
        other_reasons = (
            f' err="{error_text}"',
            ' err=" Über 0x1F\t 12 "',
            ' err="cut',
            "",
        )
        reason = self.mostly(' err="nonce too low"', other_reasons, 0.4)
        text = self.mostly(
            f"TRACE{timestamp} {phrase}{reason}",
            (
                f"{phrase} {timestamp}",
                f"😀{timestamp}\t \x85{phrase}{reason} [01-01|00:00:00.000] \t",
                timestamp,
                "",
            ),
        )
        path = self.choice(
            (
                f"/l/geth-{event_time.date()}.log",
                f"/{event_time.date()}/geth.{event_time.year}.gz",
                "/l/geth.log",
            )
        )
        path = self.mostly(path, ("/geth/relay.log",), 0.03)
        return {
            "node_id": self.choice(NODES),
            "file_path": path,
            "line_no": line_no,
            "line_text": text,
        }

    def memory_figures(self):
        alloc_bytes = self.randrange(5) * 10**9
        stats = {
            "Alloc": alloc_bytes,
            "HeapAlloc": 1,
            "Sys": self.randrange(99),
            "NumGC": self.randrange(3),
        }
        return self.some_of({name: self.figure(value) for name, value in stats.items()})

    def memory_response(self):
        body = json.dumps(
            {
                "result": self.mostly(
                    self.memory_figures(), (*_NON_OBJECTS, '{"Alloc": 1}'), 0.2
                )
            }
        )
        text = self.mostly(self.damaged(body), (None,))
        return {
            "node_id": self.choice(NODES),
            "captured_at": self.poll_time(),
            "body_text": text,
        }

    def memory_log(self):
        def generate_record():
            edge_case_timestamps = ("2025-13-01T00:00:00+00:00", "2026-01-01T00:00:00Z")
            timestamp = self.mostly(
                self.spelled(self.moment()), edge_case_timestamps, 0.05
            )
            body = self.damaged(json.dumps(self.memory_figures(), indent=2))
            return f"{timestamp} {body}" + self.choice(("\n", "\r\n", ""))

        prefix = self.choice(("", "rest of a record}\n"))
        return prefix + "".join(
            generate_record() for _ in range(self.choice((0, 150, 150, 150)))
        )
