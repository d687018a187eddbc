"""The class filters in plain Python, for comparison with Spark."""

from __future__ import annotations

import datetime as dt

from tests import brute

STATUSES = {"PLANNING", "ASSIGNED", "REVIEWING", "CANCELLED", "DECLINED", "INPROGRESS",
            "TRAINING_COMPLETED", "PENDING_CLOSE", "CLOSED"}


def _ymd(text):
    if not isinstance(text, str) or len(text) != 8 or not text.isdigit():
        return None
    try:
        return dt.date(int(text[:4]), int(text[4:6]), int(text[6:]))
    except ValueError:
        return None


def _filters_ok(o):
    if o["filter_mode"] == "full":
        return True
    if o["filter_mode"] != "filtered":
        return False
    st, si = o["filter_statuses"] or [], o["filter_sites"] or []
    lo_t = o["start_date_from"] if o["start_date_from"] and o["start_date_from"].strip() else None
    hi_t = o["start_date_to"] if o["start_date_to"] and o["start_date_to"].strip() else None
    if not (st or si or lo_t or hi_t):
        return False
    if any(s not in STATUSES for s in st) or any(x is None or not x.strip() for x in st + si):
        return False
    lo, hi = _ymd(lo_t) if lo_t else None, _ymd(hi_t) if hi_t else None
    if (lo_t and lo is None) or (hi_t and hi is None):
        return False
    return not (lo and hi and lo > hi)


def selected(folder):
    opts = {o["run_id"]: o for o in brute.rows(folder, "run_options")}
    out = set()
    for r in brute.distinct(brute.rows(folder, "api_responses"), "response_id"):
        if r["vendor"] != "fams" or not brute.ok(r["http_status"]):
            continue
        doc, parsed = brute.parse(r["body"])
        o = opts.get(r["run_id"])
        if not parsed or o is None or not _filters_ok(o):
            continue
        data = doc.get("data") if isinstance(doc, dict) else None
        classes = data.get("classList") if isinstance(data, dict) else None
        for c in classes if isinstance(classes, list) else []:
            if not isinstance(c, dict):
                continue
            status = c.get("status") if isinstance(c.get("status"), str) else None
            site = c.get("site") if isinstance(c.get("site"), str) else None
            day = _ymd(c.get("actualStartDate"))
            if o["filter_mode"] == "filtered":
                if o["filter_statuses"] and status not in o["filter_statuses"]:
                    continue
                if o["filter_sites"] and site not in o["filter_sites"]:
                    continue
                lo_t, hi_t = o["start_date_from"], o["start_date_to"]
                lo = _ymd(lo_t) if lo_t and lo_t.strip() else None
                hi = _ymd(hi_t) if hi_t and hi_t.strip() else None
                if (lo or hi) and (day is None or (lo and day < lo) or (hi and day > hi)):
                    continue
            cid = c.get("classId") if isinstance(c.get("classId"), str) else None
            out.add((r["response_id"], r["run_id"], cid, status, site, day))
    return out
