"""Plain-Python model of the ingest, used to check the Spark jobs row by row.

It reads the Parquet files with pyarrow and follows the rules literally: JSON decoding
with the standard library, owners with the standard URL splitter, first copies by
sorting. It is slow and only meant for small tables.
"""

from __future__ import annotations

import json
import re
from urllib.parse import urlparse, urlsplit

import pyarrow.parquet as pq

INT32 = (-(2**31), 2**31 - 1)
INT64 = (-(2**63), 2**63 - 1)
LONG_FIELDS = {"id"}
INT_FIELDS = {"size", "stargazers_count", "forks", "open_issues", "watchers"}
TEXT_FIELDS = {"name", "created_at", "updated_at", "pushed_at", "html_url", "language"}
FIELDS = [
    "id", "name", "created_at", "updated_at", "size", "pushed_at", "html_url",
    "stargazers_count", "language", "forks", "open_issues", "watchers",
]
RENAMES = {
    "created_at": "createdAt", "updated_at": "updatedAt", "pushed_at": "pushedAt",
    "html_url": "htmlUrl", "stargazers_count": "stargazersCount", "open_issues": "openIssues",
}


def read_rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def _number(value, bounds):
    if isinstance(value, bool) or not isinstance(value, int):
        return None
    return value if bounds[0] <= value <= bounds[1] else None


def _text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def typed_record(obj) -> dict:
    if obj is None:
        return {f: None for f in FIELDS}
    out = {}
    for f in FIELDS:
        v = obj.get(f)
        if f in LONG_FIELDS:
            out[f] = _number(v, INT64)
        elif f in INT_FIELDS:
            out[f] = _number(v, INT32)
        else:
            out[f] = _text(v)
    return out


def payload_elements(value: bytes | None):
    """The objects of a payload, or [] when the payload yields no records."""
    if value is None:
        return []
    try:
        doc = json.loads(value.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return []
    if isinstance(doc, dict):
        return [doc]
    if not isinstance(doc, list):
        return []
    if any(e is not None and not isinstance(e, dict) for e in doc):
        return []
    return doc


def parse_messages(messages: list[dict]) -> list[dict]:
    rows = []
    for m in messages:
        for pos, obj in enumerate(payload_elements(m["value"])):
            rec = typed_record(obj)
            rec.update(partition=m["partition"], offset=m["offset"], timestamp=m["timestamp"], pos=pos)
            rows.append(rec)
    return rows


def url_path(url):
    if url is None:
        return None
    try:
        return urlsplit(url).path
    except ValueError:
        return None


def strict_owner(url):
    m = re.match(r"/([^/]+)/", url_path(url) or "")
    return m.group(1) if m else None


def lenient_owner(url):
    if url_path(url) is None:
        return None
    parts = urlparse(url).path.split("/")
    return parts[1] if len(parts) >= 2 else None


def prepared(records: list[dict]) -> list[dict]:
    out = []
    for r in records:
        r = dict(r)
        r["owner"] = strict_owner(r["html_url"])
        for f in ("name", "language", "owner"):
            if r[f] is None:
                r[f] = "unknown"
        if r["id"] is None or r["html_url"] is None:
            continue
        out.append(r)
    return out


def arrival(r):
    return (r["timestamp"], r["partition"], r["offset"], r["pos"])


def first_copies(rows: list[dict]) -> dict:
    best = {}
    for r in sorted(rows, key=arrival):
        best.setdefault(r["id"], r)
    return best


def clean(records: list[dict]) -> list[dict]:
    out = []
    for r in first_copies(prepared(records)).values():
        if r["size"] is None or r["size"] < 0:
            continue
        row = {RENAMES.get(f, f): r[f] for f in FIELDS}
        row["owner"] = r["owner"]
        out.append(row)
    return out


def new_rows(cleaned: list[dict], catalog: list[dict]) -> list[dict]:
    stored = {(c["id"], c["owner"]) for c in catalog}
    return [r for r in cleaned if (r["id"], r["owner"]) not in stored]
