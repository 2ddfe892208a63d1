"""A small snapshot of edge-case values. All data is synthetic."""

import itertools
import random
from datetime import datetime, timedelta

from tests.support import (
    INF,
    NAN,
    as_extract,
    message_value,
    request_body,
    make_transaction,
    write_parquet,
)
from txnrisk.schema import MONEY_COLUMNS, RAW_TRANSACTION_SCHEMA
from txnrisk.sources.snapshot import TABLE_SCHEMAS

# Just before a DST transition: New York clocks skip from 02:00 to 03:00 on this date.
START = datetime(2024, 3, 10, 1, 50)

_MONEY_VALUES = [
    None,
    NAN,
    INF,
    -INF,
    0.0,
    0.0,
    0.0,
    -0.0,
    -12.5,
    0.04,
    100.0,
    100.0,
    100.04,
    2.5e11,
]
_NAMES = [
    None,
    "",
    " C1",
    "C1",
    "c1",
    "Ｃ1",
    "🏧",
    'a,"b"',
    "NaN",
    "x" * 600,
    "HOT",
    "HOT",
    "HOT",
]
_TYPES = [None, "", "transfer", "CASH_OUT ", "PAYMENT", *["TRANSFER", "CASH_OUT"] * 4]
_STEPS = [None, -3, 0, 1, 24, 25, 25, 48, 2**62]
_LABELS = [None, -1, 2, 0, 0, 0, 1, 1]


def _make_transactions(rng, ids, types=_TYPES, labels=_LABELS):
    return [
        make_transaction(
            id_,
            step=rng.choice(_STEPS),
            type=rng.choice(types),
            nameOrig=rng.choice(_NAMES),
            nameDest=rng.choice(_NAMES),
            isFraud=rng.choice(labels),
            isFlaggedFraud=rng.choice(_LABELS),
            **{name: rng.choice(_MONEY_VALUES) for name in MONEY_COLUMNS},
        )
        for id_ in ids
    ]


def _make_csv_lines():
    header = ",".join(RAW_TRANSACTION_SCHEMA)
    lines_by_file = {
        7: [
            f"{header}\r",
            "1,TRANSFER,1.5,C1,0,0,C2,0,0,0,0\r",
            "1,TRANSFER,1.5,C1,0,0,C2,0,0,0,0\r",
            "",
            "\r",
            " ",
            header,
            ' +2 , padded ,-1.E3,"a,""b""",.5,"NaN","",NaN,,"1",-0',
            "9223372036854775808,DEBIT,1,C1,0,0,C2,0,0,0,0",
            "1.0,DEBIT,1,C1,0,0,C2,0,0,0,0",
            '1,DEBIT,"1,000",C1,0,0,C2,0,0,0,0',
            "1,DEBIT,1e999,C1,0,0,C2,0,0,0,0",
            "1,DEBIT,Infinity,C1,0,0,C2,0,0,0,0",
            "1,DEBIT,1d,C1,0,0,C2,0,0,0,0",
            '1,DEBIT,1,"C1,0,0,C2,0,0,0,0',
            "1,DEBIT,1",
            "1,DEBIT,1,C1,0,0,C2,0,0,0,0,",
            ",,,,,,,,,,",
        ],
        -1: [
            ",".join(
                f'"{name}"' for name in ["note", *reversed(RAW_TRANSACTION_SCHEMA)]
            ),
            "hello,0,1,5,4,🏧,3,2,C1,1,CASH_OUT,9",
        ],
        3: [f"{header},step", "1,DEBIT,1,C1,0,0,C2,0,0,0,0,1"],
        4: [header.lower(), "1,DEBIT,1,C1,0,0,C2,0,0,0,0"],
        5: [header],
        6: ["", "x"],
    }
    return [
        (file_id, 3 * index - 5, line)
        for file_id, lines in lines_by_file.items()
        for index, line in enumerate(lines)
    ]


def _make_tree_nodes():
    deep_tree = [
        (1, "amount", 100.0, True),
        (2, "type", 0.5, False),
        (3, "step", 25.0, True),
        (4, "leaf", -1.0, False),
        (5, "leaf", 0.25, False),
        (6, "leaf", 2.0, False),
        (7, "newBalanceDest", 0.0, False),
        (14, "leaf", -0.5, False),
        (15, "leaf", 0.5, False),
    ]
    stump = [
        (1, "amount", 100.0, False),
        (2, "leaf", -0.25, True),
        (3, "leaf", 0.125, True),
    ]
    leaf = [(1, "leaf", 0.0, False)]
    trees_by_version = {
        2: [leaf],
        4: [stump],
        5: [deep_tree],
        9: [deep_tree, stump, leaf],
    }
    return [
        (version, 10 * tree_no, *node)
        for version, trees in trees_by_version.items()
        for tree_no, tree in enumerate(trees)
        for node in tree
    ]


def write_edge_case_snapshot(output_dir):
    rng = random.Random(1)

    def random_timestamp():
        return START + timedelta(
            minutes=rng.choice([0, 10, 19.99, 20, 40, 70, 1440, 5000])
        )

    def random_score():
        return rng.choice(
            [None, NAN, INF, -1.0, -0.0, 0.0, 0.07, 0.125, 0.5, 0.5000001, 1.0]
        )

    full_range_ids = [-(2**63), *range(-100, 800, 3), 2**63 - 1]
    stored_rows = _make_transactions(
        rng, range(150), ["TRANSFER", "CASH_OUT"], [0, 0, 1]
    )
    staged_rows = _make_transactions(rng, [None, *range(60), *range(60)])
    batches = [
        _make_transactions(rng, rng.choices(range(160), k=n % 3)) for n in range(90)
    ]
    payloads = [
        None,
        "",
        '["[]"]',
        '["[[1]]","[0]"]',
        '["[]","[1]"]',
        *map(message_value, batches),
    ]
    request_bodies = [
        None,
        "",
        "[]",
        "{}",
        '{"step": 1',
        *map(request_body, staged_rows),
    ]
    scores = [
        (run_id, id_, random_score(), random_timestamp())
        for run_id, id_ in itertools.product([-4, 2, 3, 8, 9], range(5, 50))
    ]
    tables = {
        "raw_txns": as_extract(_make_transactions(rng, full_range_ids)),
        "csv_lines": _make_csv_lines(),
        "stored_sets": [
            {**t, "split": rng.choice(["train", "test", "stream"])} for t in stored_rows
        ],
        "topic_messages": [
            (7 * n - 20, random_timestamp(), None, v) for n, v in enumerate(payloads)
        ],
        "staged_rows": [
            {
                **t,
                "staged_id": n,
                "batch_id": min(n, 1 + n % 5),
                "staged_at": random_timestamp(),
            }
            for n, t in enumerate(staged_rows)
        ],
        "consumed_batches": [(2, "a"), (2, "a"), (4, "b"), (4, "c"), (77, "d")],
        "score_requests": [
            (n, random_timestamp(), body) for n, body in enumerate(request_bodies)
        ],
        "model_versions": [
            (version, None, START + timedelta(minutes=minutes), 3, 1)
            for version, minutes in [(9, 1440), (2, 10), (4, 40.5), (5, 40)]
        ],
        "tree_nodes": _make_tree_nodes(),
        "holdout_labels": [(id_, rng.choice(_LABELS)) for id_ in range(45)],
        "holdout_scores": [
            *scores,
            *scores[::4],
            (20, 999, 0.9, START),
            (21, 6, None, START),
        ],
        "fold_scores": [
            (search_id, depth, weight, fold, None, rng.choice([0, 1]), random_score())
            for search_id, depth, weight in itertools.product([1, 2], [1, 3], [1, 9])
            for fold in rng.choices(range(3), k=8)
        ],
    }
    for name, rows in tables.items():
        write_parquet(output_dir / f"{name}.parquet", rows, TABLE_SCHEMAS[name])
