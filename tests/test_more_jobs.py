"""Further jobs against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import json
import re
from urllib.parse import quote

import pytest

from landfall.plans import contracts, responses
from tests import brute
from tests.levelup_pages import declared, violations
from tests.oracle import assert_same

FOLDERS = ["sf0.01", "odd"]
SECRET_WORDS = ("authorization", "token", "key", "password", "secret")


def _mask(v, found):
    if not isinstance(v, dict):
        return v
    out = {}
    for k, x in v.items():
        if any(w in k.lower() for w in SECRET_WORDS):
            if isinstance(x, str):
                found.append(x)
            out[k] = "[REDACTED]"
        else:
            out[k] = _mask(x, found)
    return out


def _params(text):
    try:
        v = json.loads(text)
    except (TypeError, ValueError):
        return None, []
    if not isinstance(v, dict):
        return None, []
    found = []
    return _mask(v, found), found


@pytest.mark.parametrize("tables", FOLDERS)
def test_redacted_params(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    got = {r.response_id: json.loads(r.parameters) for r in responses.redacted_request_params(spark, folder).collect()}
    want = {}
    for r in brute.rows(folder, "api_responses"):
        masked, _ = _params(r["request_parameters"])
        if masked is not None:
            want[r["response_id"]] = masked
    assert got == want


BEARER = re.compile(r"bearer (\S+)", re.I)


@pytest.mark.parametrize("tables", FOLDERS)
def test_leak_audit(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    got = {(r.response_id, r.field): r.leaks for r in responses.secret_leaks(spark, folder).collect()}
    want = {}
    for r in brute.distinct(brute.rows(folder, "api_responses"), "response_id"):
        masked, found = _params(r["request_parameters"])
        text = r["error_text"]
        secrets = {s for s in found if len(s) >= 8}
        if text is not None:
            secrets |= {m.group(3) for m in brute.LABEL_RE.finditer(text)}
            secrets |= {m.group(1) for m in BEARER.finditer(text)}
        outputs = {"error_text": brute.redact_text(text) if text is not None else None,
                   "request_parameters": json.dumps(masked, ensure_ascii=False, separators=(",", ":"))
                   if masked is not None else None}
        for field, out in outputs.items():
            n = sum(1 for s in secrets if out is not None and s in out)
            if n:
                want[(r["response_id"], field)] = n
    assert got == want


@pytest.mark.parametrize("tables", FOLDERS)
def test_landing_paths(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    got = {r.response_id: (r.ingestion_date, r.path) for r in responses.landing_paths(spark, folder).collect()}
    opts = {o["run_id"]: o for o in brute.rows(folder, "run_options")}
    want = {}
    from zoneinfo import ZoneInfo
    for r in brute.distinct(brute.rows(folder, "api_responses"), "response_id"):
        o = opts.get(r["run_id"])
        day = o["started_at"].astimezone(ZoneInfo(o["time_zone"])).date() if o else None
        if day is None:
            want[r["response_id"]] = (None, None)
            continue
        course = f"course_id={quote(r['course_id'], safe='')}/" if r["course_id"] is not None else ""
        path = (f"{r['vendor']}/{r['data_domain']}/ingestion_date={day.isoformat()}/run_id={quote(r['run_id'], safe='')}/"
                f"{course}offset={r['page_offset']:06d}.json")
        want[r["response_id"]] = (day, path)
    assert got == want


def _valid_pages(folder, domain):
    out = []
    for r in brute.distinct(brute.rows(folder, "api_responses"), "response_id"):
        if r["vendor"] != "levelup" or r["data_domain"] != domain or not brute.ok(r["http_status"]):
            continue
        doc, parsed = brute.parse(r["body"])
        if parsed and not violations(domain, doc):
            out.append((r, doc))
    return out


@pytest.mark.parametrize("tables", FOLDERS)
def test_drift(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    got = {(r.response_id, r.path) for r in contracts.drift(spark, folder).collect()}
    want = set()
    for domain, key, shape in (("course_catalog", "courses", "course"), ("learning_history", "enrollments", "enrollment")):
        for r, doc in _valid_pages(folder, domain):
            want |= {(r["response_id"], k) for k in doc.keys() - declared(domain)}
            for i, rec in enumerate(doc[key]):
                want |= {(r["response_id"], f"{key}.{i}.{k}") for k in rec.keys() - declared(shape)}
                duration = rec.get("expireDuration", rec.get("expire_duration")) or {}
                want |= {(r["response_id"], f"{key}.{i}.expireDuration.{k}") for k in duration.keys() - declared("duration")}
    assert got == want


@pytest.mark.parametrize("tables", FOLDERS)
def test_excluded_courses(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    got = {(r.response_id, r.pos): r.course_id for r in contracts.kept_courses(spark, folder).collect()}
    want = {}
    for r, doc in _valid_pages(folder, "course_catalog"):
        for i, rec in enumerate(doc["courses"]):
            vendor = rec.get("vendor")
            if isinstance(vendor, str) and vendor.strip().casefold() == "linkedin learning":
                continue
            want[(r["response_id"], i)] = brute.course_key("levelup", rec)
    assert got == want


def _instant(text):
    if text is None:
        return None
    v = dt.datetime.fromisoformat(text)
    if v.tzinfo is None:
        v = v.replace(tzinfo=dt.timezone.utc)
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None)


@pytest.mark.parametrize("tables", FOLDERS)
def test_typed_enrollments(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    got = {(r.response_id, r.pos): tuple(r)[2:] for r in contracts.typed_enrollments(spark, folder).collect()}
    best = {}
    for r, doc in _valid_pages(folder, "learning_history"):
        k = (r["run_id"], r["data_domain"], r["course_id"], r["page_offset"])
        if k not in best or (r["fetched_at"], r["response_id"]) > (best[k][0]["fetched_at"], best[k][0]["response_id"]):
            best[k] = (r, doc)
    want = {}
    for r, doc in best.values():
        for i, e in enumerate(doc["enrollments"]):
            def g(n):
                return e[n] if n in e else e.get(re.sub(r"(?<!^)([A-Z])", r"_\1", n).lower())
            want[(r["response_id"], i)] = (
                g("id"), g("courseId"), g("userId"), g("status"), float(g("progress")), float(g("score")),
                _instant(g("dateStarted")), _instant(g("dateCompleted")), g("isActive"))
    norm = {k: tuple(x.replace(tzinfo=None) if isinstance(x, dt.datetime) else x for x in v) for k, v in got.items()}
    assert norm == want


@pytest.mark.parametrize("tables", FOLDERS)
def test_skill_profiles(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    got = {(r.response_id, r.record_pos, r.skill_pos): (r.employee_id, r.skill_id, r.proficiency)
           for r in responses.inventory_skills(spark, folder).collect()}
    want = {}
    for r in brute.distinct(brute.rows(folder, "api_responses"), "response_id"):
        if r["vendor"] != "skillup" or r["data_domain"] != "skill_inventory" or not brute.ok(r["http_status"]):
            continue
        doc, parsed = brute.parse(r["body"])
        if not parsed:
            continue
        for _, arr in brute.record_arrays("skillup", "skill_inventory", doc):
            for i, rec in enumerate(arr):
                if not isinstance(rec, dict) or not isinstance(rec.get("skills"), list):
                    continue
                for j, s in enumerate(rec["skills"]):
                    if isinstance(s, dict):
                        def text(v):
                            return v if isinstance(v, str) else None
                        p = s.get("proficiency")
                        want[(r["response_id"], i, j)] = (
                            text(rec.get("employeeId")), text(s.get("skillId")),
                            p if isinstance(p, int) and not isinstance(p, bool) else None)
    assert got == want


