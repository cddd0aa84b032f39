"""Small synthetic logs and their expected results. Some lines are intentionally malformed."""

import gzip
import json

FIRST_POOL_SNAPSHOT = {
    "pending": {
        "0xA": {
            "1": {
                "hash": "0x01",
                "type": "0x4",
                "from": "0xa",
                "nonce": "0x1",
                "gas": "0x5208",
                "input": "0xdeadbeef",
                "accessList": [{"address": "0x1", "storageKeys": []}],
                "novelty": {"kept": [1, None]},
                "authorizationList": [
                    {"chainId": "0x1", "address": "0xd1", "nonce": "0x2"},
                    {
                        "chainId": "0x0",
                        "address": "0xd2",
                        "nonce": "0xffffffffffffffff",
                    },
                ],
            },
            "2": {
                "hash": "0x02",
                "type": "0x2",
                "nonce": "0x2",
                "gas": "0xzz",
                "authorizationList": [{}],
            },
            "3": 7,
        },
        "0xB": "junk",
    },
    "queued": {
        "0xC": {"9": {"hash": "0x03", "type": "0x04", "nonce": "0x9", "input": "0xabc"}}
    },
}

DUMP_LINES = [
    json.dumps(
        {
            "timestamp": "2025-05-04T10:00:00.250000+00:00",
            "pending_count": 2,
            "queued_count": 1,
            "snapshot": FIRST_POOL_SNAPSHOT,
        }
    ),
    "",
    '{"timestamp":"2025-05-04T10:00:10+00:00","error":"timeout"}',
    '{"timestamp":"2025-05-04T10:00:20+00:00","pending_cou',
    '{"timestamp":"2025-05-04T10:00:30+00:00","pending_count":"12","queued_count":"0x10","snapshot":"{broken"}',
    '{"timestamp":"2025-05-04T10:00:40+00:00"} trailing',
    json.dumps(
        {
            "timestamp": "2025-05-05T00:00:01+00:00",
            "pending_count": 3.9,
            "queued_count": None,
            "snapshot": json.dumps({"pending": {"0xD": {"0": {"hash": "0x04"}}}}),
        }
    ),
]

TRACE_LOGS = {
    "geth-2024-05-04.log": [
        'TRACE[05-04|10:00:01.001] Discarding invalid transaction err="nonce too low"',
        'TRACE[05-04|10:00:59.999] Discarding invalid transaction err="nonce too high, then nonce too low"',
        'TRACE[05-04|10:01:00.000] Discarding invalid transaction err="exceeds block gas limit"',
        'TRACE[05-04|10:01:02.000] Discarding invalid transaction err="Nonce Too Low"',
        'TRACE[05-04|10:01:03.000] Discarding freshly underpriced transaction note="nonce too low"',
        "INFO [05-04|10:01:04.000] Imported new chain segment",
        'TRACE[05-04|10:01:05] Discarding invalid transaction err="nonce too low"',
    ],
    "geth-2024-05-04.log.1.gz": [
        'TRACE[05-04|10:00:30.000] Discarding invalid transaction err="nonce too low"'
    ],
    "geth.log": [
        "TRACE[05-04|10:00:00.000] Discarding future transaction replacing pending tx"
    ],
    "other.log": [
        'TRACE[05-04|10:00:00.000] Discarding invalid transaction err="nonce too low"'
    ],
}

TRACE_SUMMARY = [
    ("2024-05-04 10:00", "invalidation", "invalidation_nonce_low", 3),
    ("2024-05-04 10:01", "exceeds", "exceeds_block_gas", 1),
    ("2024-05-04 10:01", "invalidation", "invalidation_other", 1),
    ("2024-05-04 10:01", "mempool", "mempool_underpriced", 1),
    ("2025-05-04 10:00", "mempool", "mempool_replaced", 1),
]

MEMORY_LOGS = {
    "memstats.log": [
        "junk before the first stamp",
        '2025-05-04T10:00:00+00:00 {\n  "Alloc": 100,\n  "HeapAlloc": 100,\n  "Sys": 500,\n  "NumGC": 0\n}',
        '2025-05-04T10:00:00+00:00 {"Alloc": 1, "Sys": 501, "NumGC": 1}',
        "2025-05-04T10:00:10+00:00",
        '2025-05-04T10:00:20+00:00 {"Alloc": null, "HeapAlloc": null, "Sys": null, "NumGC": null}',
        '2025-05-04T10:00:30+00:00 {"Alloc": 130, "Sys": 530, "NumGC": 3} trailing',
    ],
    "memstats.log.1.gz": [
        '2025-05-04T10:00:00+00:00 {"Alloc": 9, "Sys": 999, "NumGC": 9}',
        '2025-05-04T10:00:20+00:00 {"Alloc": "120", "Sys": 520.7, "NumGC": 2}',
        '2025-05-04T12:00:00+02:00 {"Alloc": 140, "Sys": 540, "NumGC": 4}',
    ],
}

MEMORY_SAMPLES = [
    ("2025-05-04T10:00:00+00:00", 100, 500, 0, "memstats.log"),
    ("2025-05-04T10:00:20+00:00", 120, 520, 2, "memstats.log.1.gz"),
    ("2025-05-04T12:00:00+02:00", 140, 540, 4, "memstats.log.1.gz"),
]


def dump_line(timestamp, *transactions):
    """Build a JSON dump line with the given transactions in its pending pool."""
    pool = {"pending": {"0xa": dict(enumerate(transactions))}, "queued": {}}
    return json.dumps(
        {
            "timestamp": timestamp,
            "pending_count": len(transactions),
            "queued_count": 0,
            "snapshot": pool,
        }
    )


def write_files(directory, files):
    """Write each file's lines or bytes, compressing files whose names end in .gz. Return the directory path."""
    for name, content in files.items():
        data = (
            content
            if isinstance(content, bytes)
            else "".join(f"{line}\n" for line in content).encode()
        )
        path = directory / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(gzip.compress(data) if name.endswith(".gz") else data)
    return str(directory)


def make_lines_df(spark, lines, path="/logs/geth.log"):
    """Create a DataFrame of numbered log lines for a single file on node 0."""
    rows = [(0, path, line_no, text) for line_no, text in enumerate(lines, start=1)]
    return spark.createDataFrame(
        rows, "node_id bigint, file_path string, line_no bigint, line_text string"
    )
