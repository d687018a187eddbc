"""Plain-Python statements of the response jobs, row by row, for comparison with Spark."""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq

RECORD_ARRAYS = {
    ("levelup", "course_catalog"): [["courses"]],
    ("levelup", "learning_history"): [["enrollments"]],
    ("skillup", "skill_taxonomy"): [["items"]],
    ("skillup", "skill_inventory"): [[p for k in ("items", "employees", "skillProfiles", "profiles", "data")
                                      for p in (k, k + ".items")]],
    ("skillup", "assessment_history"): [["reports"]],
    ("datacamp", "course_catalog_live"): [["data"]],
    ("datacamp", "course_catalog_archived"): [["data"]],
    ("datacamp", "learning_history"): [["events", "data"]],
    ("coursera", "course_catalog"): [["elements"]],
    ("coursera", "course_detail"): [["elements"]],
    ("coursera", "learning_history"): [["elements"]],
    ("linkedin", "course_catalog"): [["elements"]],
    ("linkedin", "course_detail"): [["elements"]],
    ("linkedin", "learning_history"): [["elements"]],
    ("harvard_hmm", "course_catalog"): [["list"]],
    ("harvard_spark", "course_catalog"): [["list"]],
    ("fams", "training_data"): [["data.classList"], ["data.studentList"]],
}


def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def distinct(rs: list[dict], key: str) -> list[dict]:
    seen, out = set(), []
    for r in rs:
        if r[key] not in seen:
            seen.add(r[key])
            out.append(r)
    return out


def parse(body):
    if body is None:
        return None, False
    try:
        text = body.decode("utf-8")
    except UnicodeDecodeError:
        return None, False
    if text.startswith("\ufeff"):
        text = text[1:]
    try:
        return json.loads(text), True
    except ValueError:
        return None, False


def ok(status) -> bool:
    return status is not None and 200 <= status <= 299


def _at(doc, path):
    cur = doc
    for part in path.split("."):
        if not isinstance(cur, dict) or part not in cur:
            return None
        cur = cur[part]
    return cur


def record_arrays(vendor, domain, doc):
    out = []
    if not isinstance(doc, dict):
        return out
    for group in RECORD_ARRAYS.get((vendor, domain), []):
        for p in group:
            v = _at(doc, p)
            if isinstance(v, list):
                out.append((p, v))
                break
    return out


def count_records(folder):
    res = {}
    for r in distinct(rows(folder, "api_responses"), "response_id"):
        if not ok(r["http_status"]):
            continue
        doc, parsed = parse(r["body"])
        if parsed:
            res[r["response_id"]] = sum(len(a) for _, a in record_arrays(r["vendor"], r["data_domain"], doc))
    return res


def classify(folder):
    res = {}
    for r in distinct(rows(folder, "api_responses"), "response_id"):
        s = r["http_status"]
        if s is None:
            kind = "transport"
        elif not ok(s):
            kind = "http"
        elif not parse(r["body"])[1]:
            kind = "parse"
        else:
            continue
        if kind == "parse":
            retry = False
        elif r["vendor"] == "fams":
            retry = s is None or s == 429 or s >= 500
        else:
            retry = s is None or s in (408, 429) or s >= 500
        res[r["response_id"]] = (r["vendor"], kind, retry)
    return res


LABELS = ("authorization", "x-api-key", "apikey", "api_key", "api-key",
          "privatekey", "private_key", "private-key", "password", "secret")
LABEL_RE = re.compile("(" + "|".join(re.escape(x) for x in LABELS) + r")(\s*[:=]\s*)([^\s,;]+)", re.I)


def redact_text(text):
    return LABEL_RE.sub(lambda m: m.group(1) + m.group(2) + "[REDACTED]", text)[:1000]


def course_key(vendor, rec):
    if not isinstance(rec, dict):
        return None
    if vendor == "levelup":
        value = rec.get("id") or rec.get("courseId")
    elif vendor == "coursera":
        value = rec.get("contentId")
    else:
        value = rec.get("urn")
    if value is None or isinstance(value, (dict, list)):
        return None
    text = str(value)
    return text if text.strip() else None
