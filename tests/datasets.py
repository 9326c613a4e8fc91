"""Dataset variants with synthetic data quality issues for testing."""

import json
import random
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from playlytics.functions.utc import MAX_EPOCH_MILLIS
from playlytics.topics import TOPICS

TABLES = [
    f"{layer}_{topic.short_name}"
    for layer in ("topic", "stage", "core")
    for topic in TOPICS
]

_HOT_ACCOUNT = {"userId": 7, "sessionId": 7, "username": "Hot Account"}
_EDGE_CASE_VALUES = {
    "duration": [0, -1],
    "listen_duration": [0, -5, 10**15],
    "song_duration": [0, -5],
    "registration": [-1, 2**62],
    "artist": ["", " ", "\U0001f3b5", "￮"],
    "username": [""],
    "month": [13],
}


def write_variant(
    source: str, target: Path, transform: Callable[[list[dict]], list[dict]]
) -> str:
    """Apply ``transform`` to each table in ``source`` and write it to ``target`` as two files."""
    for name in TABLES:
        table = pq.read_table(f"{source}/{name}.parquet")
        rows = transform(table.to_pylist())
        (target / f"{name}.parquet").mkdir()
        for part in range(2):
            part_table = pa.Table.from_pylist(rows[part::2], table.schema)
            pq.write_table(
                part_table, target / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(target)


def hostile(rows: list[dict]) -> list[dict]:
    """Skew a third of the rows to one session and inject nulls, edge cases and duplicates."""
    rng = random.Random(0)
    if "value" in rows[0]:
        rows = [row | {"value": _corrupt_message(row["value"], rng)} for row in rows]
        rows += rng.sample(rows, len(rows) // 20)
        offsets = rng.sample(range(2 * len(rows)), len(rows))
        # Offsets form dense ranges separated by gaps of widely varying size.
        gapped_offsets = (
            offset + 2 ** (20 * (2 * offset // len(rows))) for offset in offsets
        )
        return [
            row | {"msg_offset": offset} for row, offset in zip(rows, gapped_offsets)
        ]
    duplicates = [rows[len(rows) // 2]] * (len(rows) // 2)
    rows = [_corrupt_event(row, rng) for row in rows]
    rows += rng.sample(rows, len(rows) // 20) + duplicates
    rng.shuffle(rows)
    return rows


def _corrupt_event(event: dict, rng: random.Random) -> dict:
    event = dict(event)
    if rng.random() < 1 / 3:
        event |= {name: value for name, value in _HOT_ACCOUNT.items() if name in event}
    for name in event:
        # Corrupt partition columns rarely, because each extra partition is another file to write.
        corruption_rate = 0.0003 if name in ("year", "month", "day") else 0.02
        if rng.random() < corruption_rate:
            event[name] = rng.choice([None, *_EDGE_CASE_VALUES.get(name, [])])
    return event


def _corrupt_message(value: bytes | None, rng: random.Random) -> bytes | None:
    try:
        event = json.loads(value)
    except (TypeError, ValueError):
        return value
    if not isinstance(event, dict):
        return value
    if rng.random() < 0.005:
        event["ts"] = rng.choice([0, MAX_EPOCH_MILLIS])
    return json.dumps(_corrupt_event(event, rng)).encode()
