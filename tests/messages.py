"""Small made-up topic messages for tests: repository objects invented for the test."""

from __future__ import annotations

import datetime as dt
import json

from repolens.schema import MESSAGE_SCHEMA

BASE_TIME = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)


def record(id, owner="a", size=5, stars=1, url=True, **extra):
    """An invented repository object; ``url=False`` leaves the page URL null."""
    rec = {
        "id": id,
        "name": f"r{id}",
        "created_at": "2020-01-01T00:00:00Z",
        "updated_at": "2026-01-01T00:00:00Z",
        "size": size,
        "pushed_at": "2025-01-01T00:00:00Z",
        "html_url": f"https://codehub.example/{owner}/r{id}" if url else None,
        "stargazers_count": stars,
        "language": "Go",
        "forks": 1,
        "open_issues": 0,
        "watchers": stars,
    }
    rec.update(extra)
    return rec


def message_rows(payloads, start_offset=0, partition=0, minutes=None):
    """Messages for the given payloads (lists of objects, or raw text) in offset order."""
    rows = []
    for i, payload in enumerate(payloads):
        text = payload if isinstance(payload, (str, type(None))) else json.dumps(payload)
        minute = (minutes[i] if minutes else start_offset + i)
        rows.append(
            (
                partition,
                start_offset + i,
                BASE_TIME + dt.timedelta(minutes=minute),
                0,
                "repo-listings",
                None,
                None if text is None else bytearray(text.encode("utf-8")),
            )
        )
    return rows


def write_delivery(spark, folder, name, rows):
    """Append one file of messages to a file-backed topic folder."""
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")
