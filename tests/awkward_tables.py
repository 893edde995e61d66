"""Edge-case rows to add to the sample tables. All of them, including the malformed strings, are synthetic."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from clicksieve.sources.tables import TABLES

NAN, INFINITY = float("nan"), float("inf")
HOT_KEY_IP = 77
BASE_TIME = datetime(2025, 3, 5, 12)

INVALID_TIMESTAMPS = [
    None,
    "",
    "2025-02-30 10:00:00",
    "2025-03-01 24:00:00",
    "2025-03-01 10:00:60",
    "2025-03-01T10:00:00",
    " 2025-03-01 10:00:00",
    "2025-03-01 10:00:00\n",
    "2025-3-1 10:00:00",
    "2025-03-01 10:00:00.5",
    "２０２５-03-01 10:00:00",
]


def _clicks() -> list[dict]:
    """Build edge-case clicks plus a hot-key IP with a third of all clicks, half of them in a single second."""
    rng = random.Random(1)
    base = {
        "ip": HOT_KEY_IP,
        "app": 0,
        "device": 0,
        "os": 0,
        "channel": 0,
        "click_time": str(BASE_TIME),
        "is_attributed": 0,
    }
    rows = [
        {
            **base,
            **{name: rng.randrange(4) for name in ("app", "device", "os", "channel")},
            "click_time": str(
                BASE_TIME
                + timedelta(seconds=rng.randrange(-400_000, 400_000) * (i % 2))
            ),
            "is_attributed": int(rng.random() < 0.03),
        }
        for i in range(2_000)
    ]
    rows += [{**base, "click_time": timestamp} for timestamp in INVALID_TIMESTAMPS]
    rows += [
        {**base, name: value}
        for name in ("ip", "os", "is_attributed")
        for value in (None, -1)
    ]
    rows += [
        dict.fromkeys(base),
        {**base, "is_attributed": 2},
        {**base, "ip": 2**40, "app": 5_000, "device": 9_000},
    ]
    offsets = (0, 21_600, 43_201, 200_000)
    rows += [
        {**base, "ip": 5, "click_time": str(BASE_TIME + timedelta(seconds=offset))}
        for offset in offsets
    ]
    return [{**row, "click_id": 10**10 + 4_000_003 * i} for i, row in enumerate(rows)]


def _csv_lines() -> list[dict]:
    lines = [
        ' "1" , 002 ,3.0,"4", 5 ,"2025-03-05 12:00:00",never,1.0,"a, b",c',
        f"{HOT_KEY_IP},0,0,0,0,2025-03-05 12:00:00,,0",
        f"{HOT_KEY_IP},0,0,0,0,2025-03-05 12:00:00,,0",
        f"{HOT_KEY_IP},0,0,0,0,2025-03-12 12:00:00,,0",
        f"{HOT_KEY_IP},0,0,0,0,2025-04-01 00:00:00,,0",
        "1,2,3,4,5,2025-03-05 12:00:00,,4294967297",
        "1234567890123456789,2,3,4,5,2025-03-05 12:00:00,,0",
        "1,2,3,4,5.00,2025-03-05 12:00:00,,0",
        "+1,2,3,4,5,2025-03-05 12:00:00,,0",
        "\t1,2,3,4,5,2025-03-05 12:00:00,,0",
        "   ",
    ]
    return [
        {"line_id": 10**9 + i, "file_name": "odd.csv", "line_text": text}
        for i, text in enumerate(lines)
    ]


def _requests() -> list[dict]:
    click = {"ip": HOT_KEY_IP, "app": 1, "device": 2, "os": 3, "channel": 4}
    payload = json.dumps(click)
    ip_literals = [
        "1e3",
        "100.0",
        "-0",
        "2.5",
        "-1",
        "true",
        "null",
        "[1]",
        '"007"',
        '"3.0"',
        '"+3"',
        '" 3"',
        '""',
        '"３"',
    ]
    ip_literals += [
        str(2**63 - 1),
        str(2**63),
        "1e30",
        "1e-2",
        "12e10",
        "-0e0",
        "3.0000000000000000001",
        '"1E3"',
    ]
    timestamps = [
        None,
        5,
        {},
        "",
        "2025-03-09T02:30:00.123456+08:00",
        "2025-03-09 02:30:00Z",
        "2025-02-30T00:00:00",
    ]
    timestamps += ["2025-03-09T02:30:00.1234567", "2025-03-09", "2025-03-09T02:30"]
    bodies = [payload.replace(str(HOT_KEY_IP), literal) for literal in ip_literals]
    bodies += [
        json.dumps({**click, "click_time": timestamp}) for timestamp in timestamps
    ]
    bodies += [
        None,
        "",
        "null",
        "3",
        f"[{payload}]",
        f"{payload} x",
        f"{payload}{payload}",
        f"{payload},{payload}",
        f"{payload}]",
        "{}",
    ]
    bodies += [
        f" \n{payload}\t",
        payload[:-1],
        payload.replace('"', "'"),
        payload.replace("ip", "IP"),
        '{"ip": -1, ' + payload[1:],
    ]
    batches = [
        [],
        [click] * 70,
        [click, 1],
        [click, None],
        [payload],
        [[click]],
        None,
        click,
        json.dumps([click]),
    ]
    requests = [("/predict", body) for body in bodies]
    requests += [
        ("/Predict", payload),
        ("/predict ", None),
        ("/batch-predict", payload),
    ]
    requests += [
        ("/batch-predict", json.dumps({"clicks": clicks})) for clicks in batches
    ]
    rows = [
        {
            "request_id": 10**12 + i,
            "received_at": BASE_TIME + timedelta(days=7),
            "endpoint": endpoint,
            "body": body,
        }
        for i, (endpoint, body) in enumerate(requests)
    ]
    return rows + rows[::7]


def _calls() -> list[dict]:
    rows = [
        {
            "call_id": 10**12 + i,
            "batch_id": 10**12 + i // 160,
            "served_at": BASE_TIME,
            "ip": HOT_KEY_IP,
            "app": 0,
            "model_version": "v3" if i % 5 else "V3",
            "raw_score": (0.9, None, 0.6, NAN, 0.03125, -0.5, INFINITY, 0.1)[i % 8],
            "latency_ms": (1.0, None, NAN, INFINITY, 1000.0, 5000.0)[i % 6],
        }
        for i in range(360)
    ]
    return rows + rows[::9]


def _holdout_scores() -> list[dict]:
    groups = {
        ("perfect", "val"): [
            (1, 0.9),
            (1, 0.8),
            (0, 0.1),
            (0, None),
            (0, NAN),
            (None, 0.5),
            (2, 0.5),
            (0, -0.0),
        ],
        ("perfect", "test"): [(1, 0.5845), (0, 0.5), (1, 1.5)],
        ("constant", "val"): [(1, 0.3), (0, 0.3), (0, 0.3)],
        ("tiny", "val"): [(1, 0.001), (0, 0.002)],
        ("positive", "Val"): [(1, 0.7)],
    }
    return [
        {
            "click_id": 1,
            "model_version": version,
            "eval_set": eval_set,
            "is_attributed": label,
            "score": score,
        }
        for (version, eval_set), pairs in groups.items()
        for label, score in pairs
    ]


def _embeddings() -> list[dict]:
    valid = [0.5] * 64
    cases = [
        (valid, valid, 900.0),
        ([300.0] * 64, valid, -900.0),
        (valid, valid, NAN),
        (None, valid, 1.0),
    ]
    cases += [
        (valid, valid[1:], 1.0),
        (valid, [None, *valid[1:]], 1.0),
        ([INFINITY, *valid[1:]], valid, 1.0),
    ]
    return [
        {
            "click_id": 10**10 + 4_000_003 * i,
            "teacher_emb": teacher,
            "student_emb": student,
            "teacher_logit": logit,
        }
        for i, (teacher, student, logit) in enumerate(cases)
    ]


def _run_metrics() -> list[dict]:
    curves = {
        "stalls": [0.5] * 11 + [0.9],
        "recovers": [0.5] * 10 + [0.9, 0.1],
        "never_improves": [0.0] * 12,
        "unreadable": [NAN, INFINITY],
    }
    rows = [
        {
            "run_id": run,
            "metric": metric,
            "step": 2 * step,
            "metric_value": value,
            "logged_at": BASE_TIME,
        }
        for run, values in curves.items()
        for step, value in enumerate(values, start=1)
        for metric in ("val_auc_roc", "val_pr_auc")
    ]
    final_metric = {
        "metric": "test_auc_roc",
        "step": 0,
        "logged_at": datetime(2030, 1, 1),
    }
    return rows + [
        {**final_metric, "run_id": run, "metric_value": value}
        for run in ("Zed", "ábc")
        for value in (0.1, 0.7)
    ]


EDGE_CASE_ROWS = {
    "ad_clicks": _clicks(),
    "unlabeled_clicks": _clicks()[1_900:],
    "sample_csv_lines": _csv_lines(),
    "score_requests": _requests(),
    "inference_log": _calls(),
    "holdout_scores": _holdout_scores(),
    "node_embeddings": _embeddings(),
    "run_metrics": _run_metrics(),
    "online_ip": [
        {
            "ip": HOT_KEY_IP,
            "event_timestamp": BASE_TIME,
            "ip_click_count": NAN,
            "ip_unique_apps": 3.0,
        },
        {
            "ip": 1_000,
            "event_timestamp": BASE_TIME - timedelta(microseconds=1),
            "ip_click_count": 9.0,
        },
    ],
}


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    """Copy the tables from ``source_dir`` to ``target_dir``, prepending the edge-case rows."""
    for name in TABLES:
        table = pq.read_table(source_dir / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(EDGE_CASE_ROWS.get(name, []), table.schema)
        pq.write_table(
            pa.concat_tables([edge_cases, table]), target_dir / f"{name}.parquet"
        )
