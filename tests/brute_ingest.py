"""Plain-Python statements of the ingestion roll-ups of the simpler vendors."""

from __future__ import annotations

from tests import brute
from tests.levelup_pages import violations


def open_runs(folder, vendor):
    events = brute.rows(folder, "ledger_events")
    paged = {e["run_id"] for e in events if e["entity"] == "page"}
    regs = {}
    for e in sorted(events, key=lambda e: e["seq"]):
        if e["entity"] == "run" and e["op"] == "register" and e["run_id"] not in regs:
            regs[e["run_id"]] = e["vendor"]
    return {r for r, v in regs.items() if v == vendor and r not in paged}


def _retryable(vendor, status):
    if status is None:
        return True
    if vendor == "fams":
        return status == 429 or status >= 500
    return status in (408, 429) or status >= 500


def decided_pages(folder, vendor, key, completes):
    runs = open_runs(folder, vendor)
    best = {}
    for r in brute.distinct(brute.rows(folder, "api_responses"), "response_id"):
        if r["vendor"] != vendor or r["run_id"] not in runs:
            continue
        k = tuple(r[c] for c in key)
        if k not in best or (r["fetched_at"], r["response_id"]) > (best[k]["fetched_at"], best[k]["response_id"]):
            best[k] = r
    pages = []
    for r in best.values():
        ok = brute.ok(r["http_status"])
        doc, parsed = brute.parse(r["body"]) if ok else (None, False)
        done, count = completes(r, doc, parsed) if ok else (False, 0)
        if done:
            status = "completed"
        elif ok:
            status = "terminal_failed"
        else:
            status = "retryable_failed" if _retryable(vendor, r["http_status"]) else "terminal_failed"
        pages.append(dict(r, status=status, count=count if done else 0))
    first_fail = {}
    for p in pages:
        if p["status"] != "completed":
            c = (p["run_id"], p["data_domain"])
            first_fail[c] = min(first_fail.get(c, p["page_offset"]), p["page_offset"])
    kept = [p for p in pages if p["page_offset"] <= first_fail.get((p["run_id"], p["data_domain"]), p["page_offset"])]
    return runs, kept


def three_domain(folder, vendor, domains, completes):
    runs, pages = decided_pages(folder, vendor, ["run_id", "data_domain", "page_offset"], completes)
    out = {}
    for run in runs:
        mine = [p for p in pages if p["run_id"] == run]
        failed = {d: any(p["status"] != "completed" for p in mine if p["data_domain"] == d) for d in domains}
        terminal = any(p["status"] == "terminal_failed" for p in mine)
        if all(failed.values()) and not terminal:
            status = "failed"
        elif any(failed.values()):
            status = "partial_failure"
        else:
            status = "succeeded"
        sums = {}
        for p in mine:
            if p["status"] == "completed":
                sums[p["data_domain"]] = sums.get(p["data_domain"], 0) + p["count"]
        out[run] = (vendor, status, 0, 0, tuple(sorted(sums.items())))
    return out


def skillup_completes(r, doc, parsed):
    if not parsed or not isinstance(doc, dict):
        return False, 0
    arrays = brute.record_arrays("skillup", r["data_domain"], doc)
    n = sum(len(a) for _, a in arrays)
    if r["data_domain"] == "skill_taxonomy":
        return isinstance(doc.get("items"), list) and isinstance(doc.get("hasNextPage"), bool), n
    return bool(arrays), n


def datacamp_completes(r, doc, parsed):
    if not parsed or not isinstance(doc, dict):
        return False, 0
    n = sum(len(a) for _, a in brute.record_arrays("datacamp", r["data_domain"], doc))
    if r["data_domain"] == "learning_history":
        meta = doc.get("meta")
        pages = meta.get("numberOfPages") if isinstance(meta, dict) else None
        return isinstance(pages, int) and not isinstance(pages, bool) and pages >= 0, n
    return True, n


def fams(folder):
    def completes(r, doc, parsed):
        if not parsed:
            return False, 0
        data = doc.get("data") if isinstance(doc, dict) else None
        ok = (isinstance(doc, dict) and doc.get("success") is True and isinstance(data, dict)
              and isinstance(data.get("classList"), list) and isinstance(data.get("studentList"), list))
        return ok, (len(data["classList"]) + len(data["studentList"])) if ok else 0
    runs, pages = decided_pages(folder, "fams", ["run_id"], completes)
    out = {}
    for run in runs:
        done = [p for p in pages if p["run_id"] == run and p["status"] == "completed"]
        if done:
            out[run] = ("fams", "succeeded", done[0]["count"], (("training_data", done[0]["count"]),))
        else:
            out[run] = ("fams", "failed", None, ())
    return out


def levelup(folder):
    runs = open_runs(folder, "levelup")
    best = {}
    for r in brute.distinct(brute.rows(folder, "api_responses"), "response_id"):
        if r["vendor"] != "levelup" or r["run_id"] not in runs:
            continue
        k = (r["run_id"], r["data_domain"], r["course_id"], r["page_offset"])
        if k not in best or (r["fetched_at"], r["response_id"]) > (best[k]["fetched_at"], best[k]["response_id"]):
            best[k] = r
    pages = []
    for r in best.values():
        ok = brute.ok(r["http_status"])
        doc, parsed = brute.parse(r["body"]) if ok else (None, False)
        done = ok and parsed and not violations(r["data_domain"], doc)
        status = "completed" if done else ("terminal_failed" if ok else (
            "retryable_failed" if _retryable("levelup", r["http_status"]) else "terminal_failed"))
        key = "courses" if r["data_domain"] == "course_catalog" else "enrollments"
        recs = doc[key] if done else []
        pages.append(dict(r, status=status, count=len(recs), recs=recs))
    first = {}
    for p in pages:
        if p["status"] != "completed":
            c = (p["run_id"], p["data_domain"], p["course_id"])
            first[c] = min(first.get(c, p["page_offset"]), p["page_offset"])
    pages = [p for p in pages if p["page_offset"] <= first.get((p["run_id"], p["data_domain"], p["course_id"]),
                                                                p["page_offset"])]
    starts = {o["run_id"]: o["started_at"] for o in brute.rows(folder, "run_options")}
    out = {}
    for run in runs:
        mine = [p for p in pages if p["run_id"] == run]
        cat_failed = any(p["status"] != "completed" for p in mine if p["data_domain"] == "course_catalog")
        courses = set()
        for p in mine:
            if p["data_domain"] == "course_catalog" and p["status"] == "completed":
                for rec in p["recs"]:
                    v = rec.get("vendor") if isinstance(rec, dict) else None
                    if isinstance(v, str) and v.strip().casefold() == "linkedin learning":
                        continue
                    key = brute.course_key("levelup", rec)
                    if key is not None:
                        courses.add(key)
        bad_courses = {p["course_id"] for p in mine
                       if p["data_domain"] == "learning_history" and p["status"] != "completed"}
        bad = 0 if cat_failed else len(courses & bad_courses)
        good = 0 if cat_failed else len(courses - bad_courses)
        status = "failed" if cat_failed else ("partial_failure" if bad else "succeeded")
        sums = {}
        for p in mine:
            if p["status"] == "completed":
                sums[p["data_domain"]] = sums.get(p["data_domain"], 0) + p["count"]
        out[run] = ("levelup", status, starts.get(run), sums.get("course_catalog", 0),
                    sums.get("learning_history", 0), good, bad, tuple(sorted(sums.items())))
    return out


def catalog_vendor(folder, vendor, bad_cursors, rejected_runs):
    """The roll-up, given the responses with a malformed cursor and the runs whose history start is refused."""
    runs = open_runs(folder, vendor)
    best = {}
    for r in brute.distinct(brute.rows(folder, "api_responses"), "response_id"):
        if r["vendor"] != vendor or r["run_id"] not in runs:
            continue
        k = (r["run_id"], r["data_domain"], r["course_id"], r["page_offset"])
        if k not in best or (r["fetched_at"], r["response_id"]) > (best[k]["fetched_at"], best[k]["response_id"]):
            best[k] = r
    pages = []
    for r in best.values():
        ok = brute.ok(r["http_status"])
        doc, parsed = brute.parse(r["body"]) if ok else (None, False)
        stored = ok and parsed and isinstance(doc, dict)
        done = stored and r["response_id"] not in bad_cursors
        status = "completed" if done else ("terminal_failed" if ok else (
            "retryable_failed" if _retryable(vendor, r["http_status"]) else "terminal_failed"))
        elements = doc.get("elements") if stored else None
        recs = elements if isinstance(elements, list) else []
        pages.append(dict(r, status=status, count=len(recs), recs=recs if done else []))
    chain = ["run_id", "data_domain", "course_id"] + (["window_start"] if vendor == "linkedin" else [])
    first = {}
    for p in pages:
        if p["status"] != "completed":
            c = tuple(p[x] for x in chain)
            first[c] = min(first.get(c, p["page_offset"]), p["page_offset"])
    pages = [p for p in pages if p["page_offset"] <= first.get(tuple(p[x] for x in chain), p["page_offset"])]
    out = {}
    for run in runs:
        mine = [p for p in pages if p["run_id"] == run]
        cat = [p for p in mine if p["data_domain"] == "course_catalog"]
        cat_failed = any(p["status"] != "completed" for p in cat)
        hist_failed = any(p["status"] != "completed" for p in mine if p["data_domain"] == "learning_history")
        hist_failed = hist_failed or run in rejected_runs
        done = bool(cat) and not cat_failed
        courses = set()
        if done:
            for p in cat:
                for rec in p["recs"]:
                    key = brute.course_key(vendor, rec)
                    if key is not None:
                        courses.add(key)
        bad_details = {p["course_id"] for p in mine if p["data_domain"] == "course_detail" and p["status"] != "completed"}
        bad = len(courses & bad_details)
        good = len(courses - bad_details)
        if cat_failed and hist_failed:
            status = "failed"
        elif cat_failed or hist_failed or bad:
            status = "partial_failure"
        else:
            status = "succeeded"
        sums = {}
        for p in mine:
            if p["status"] == "completed" and (p["data_domain"] != "course_detail" or done):
                sums[p["data_domain"]] = sums.get(p["data_domain"], 0) + p["count"]
        out[run] = (vendor, status, sums.get("course_catalog", 0), sums.get("learning_history", 0), good, bad,
                    tuple(sorted(sums.items())))
    return out
