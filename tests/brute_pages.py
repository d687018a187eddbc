"""A plain-Python statement of what each response is worth and how its chain goes on.

``judge`` returns (stored, status, reason, records, next position or None, last) for one response by itself.
"""

from __future__ import annotations

from urllib.parse import unquote_plus

from tests import brute
from tests.levelup_pages import violations

HARVARD = ("harvard_hmm", "harvard_spark")


def whole(value, booleans=False):
    if isinstance(value, bool):
        return int(value) if booleans else None
    return value if isinstance(value, int) else None


def digits(text):
    return int(text) if isinstance(text, str) and text and set(text) <= set("0123456789") else None


def only_start(url):
    """The single all-digit ``start`` in a URL's query, else None."""
    if not isinstance(url, str) or "?" not in url.split("#")[0]:
        return None
    found = [unquote_plus(p[6:]) for p in url.split("#")[0].split("?", 1)[1].split("&") if p.startswith("start=") and len(p) > 6]
    return digits(found[0]) if len(found) == 1 else None


def shape_kept(vendor, domain, doc):
    if vendor == "levelup":
        return not violations(domain, doc)
    if not isinstance(doc, dict):
        return False
    if vendor == "fams":
        data = doc.get("data")
        return doc.get("success") is True and isinstance(data, dict) and all(isinstance(data.get(k), list) for k in ("classList", "studentList"))
    if vendor in HARVARD:
        return isinstance(doc.get("list"), list)
    if domain == "skill_taxonomy":
        return isinstance(doc.get("items"), list) and isinstance(doc.get("hasNextPage"), bool)
    if domain == "skill_inventory":
        return bool(brute.record_arrays(vendor, domain, doc))
    if domain == "assessment_history":
        return isinstance(doc.get("reports"), list)
    if (vendor, domain) == ("datacamp", "learning_history"):
        meta = doc.get("meta")
        pages = whole(meta.get("numberOfPages")) if isinstance(meta, dict) else None
        return pages is not None and pages >= 0
    return True


def cursor(vendor, doc, start):
    """(malformed, last, next) of a Coursera or LinkedIn page."""
    paging = doc.get("paging")
    if vendor == "coursera":
        following = paging.get("next") if isinstance(paging, dict) else None
        if following is None or following == "" or following is False:
            return False, True, None
        value = whole(following)
        if isinstance(following, str):
            value = digits(following) if digits(following) is not None else only_start(following)
    else:
        links = paging.get("links") if isinstance(paging, dict) else None
        if not isinstance(links, list):
            return True, None, None
        onward = [x for x in links if isinstance(x, dict) and x.get("rel") == "next"]
        if not onward:
            return False, True, None
        value = only_start(onward[0].get("href"))
    bad = value is None or start is None or value <= start
    return bad, None if bad else False, None if bad else value


def onward(vendor, domain, doc, position, size, count):
    """(last, next) of a completed page of the feeds that count pages or rows."""
    flag = doc.get("hasNextPage") if isinstance(doc.get("hasNextPage"), bool) else None
    if vendor == "levelup":
        total, returned = whole(doc.get("totalItems"), True), whole(doc.get("returnedItems"), True)
        last = (returned == 0 or position + returned >= total) if None not in (total, returned) else count < size
        return last, position + size
    if vendor in HARVARD:
        return count == 0, position + size
    if domain == "skill_taxonomy":
        return not flag, position + 1
    if domain == "skill_inventory":
        meta = next((doc[k] for k in ("pagination", "metadata", "meta") if isinstance(doc.get(k), dict)), doc)
        number = position if meta.get("pageNumber") is None and "pageNumber" not in meta else whole(meta["pageNumber"], True)
        pages = whole(meta.get("totalPages"), True)
        if isinstance(meta.get("hasNextPage"), bool):
            return not meta["hasNextPage"], position + 1
        return (number >= pages if None not in (number, pages) else count < size), position + 1
    if domain == "assessment_history":
        total = whole(doc.get("totalPages"), True)
        if flag is False or (total is not None and position >= total):
            return True, position + 1
        return (False if flag or total is not None else count < size), position + 1
    if (vendor, domain) == ("datacamp", "learning_history"):
        return position >= doc["meta"]["numberOfPages"], position + 1
    return True, None


def judge(vendor, domain, status, body, position, start, size):
    """A dict of the verdict on one response, judged by itself."""
    retry = status is None or status >= 500 or status in ((429,) if vendor == "fams" else (408, 429))
    failed = {"stored": False, "records": 0, "last": None, "next": None}
    if not brute.ok(status):
        return failed | {"status": "retryable_failed" if retry else "terminal_failed", "reason": "transport" if status is None else "http", "doc": None}
    doc, parsed = brute.parse(body)
    failed |= {"status": "terminal_failed", "doc": doc if parsed else None}
    if not parsed:
        return failed | {"reason": "parse"}
    if not shape_kept(vendor, domain, doc):
        return failed | {"reason": "contract", "stored": vendor == "fams" or (vendor in HARVARD and isinstance(doc, dict))}
    count = sum(len(a) for _, a in brute.record_arrays(vendor, domain, doc))
    if vendor in ("coursera", "linkedin") and domain in ("course_catalog", "learning_history"):
        bad, last, following = cursor(vendor, doc, start)
        if bad:
            return failed | {"reason": "cursor", "stored": True}
    else:
        last, following = onward(vendor, domain, doc, position, size, count)
    return {"stored": True, "status": "completed", "reason": None, "records": count, "last": last, "next": None if last else following, "doc": doc}


def routed(folder):
    """response_id -> (row, verdict) of all distinct responses, set against each other."""
    rows = brute.distinct(brute.rows(folder, "api_responses"), "response_id")
    verdicts, deciding = {}, {}
    for r in rows:
        asked = brute.json.loads(r["request_parameters"])
        start = whole(asked.get("start")) if isinstance(asked.get("start"), int) else digits(asked.get("start"))
        sizes = [asked.get(k) for k in ("_limit", "pageSize", "PageSize", "limit") if k in asked]
        size = (whole(sizes[0]) if not isinstance(sizes[0], str) else digits(sizes[0])) if sizes else None
        start = start if r["vendor"] == "linkedin" else r["page_offset"]
        verdicts[r["response_id"]] = judge(r["vendor"], r["data_domain"], r["http_status"], r["body"], r["page_offset"], start, size or 0)
        key = tuple(r[c] for c in ("run_id", "data_domain", "course_id", "page_offset"))
        if key not in deciding or (r["fetched_at"], r["response_id"]) > (deciding[key]["fetched_at"], deciding[key]["response_id"]):
            deciding[key] = r
    chain, first = lambda r: tuple(r[c] for c in ("run_id", "data_domain", "course_id", "window_start")), {}
    for r in deciding.values():
        if verdicts[r["response_id"]]["status"] != "completed":
            first[chain(r)] = min(first.get(chain(r), r["page_offset"]), r["page_offset"])
    decides = {r["response_id"] for r in deciding.values()}
    out = {}
    for r in rows:
        verdict = verdicts[r["response_id"]]
        gone = "superseded" if r["response_id"] not in decides else "discarded" if r["page_offset"] > first.get(chain(r), r["page_offset"]) else None
        out[r["response_id"]] = (r, verdict | ({"stored": False, "status": None, "reason": gone} if gone else {}))
    return out


def followed(folder):
    """Rows of every recorded chain, by walking through it."""
    used = {}
    for a in brute.rows(folder, "recorded_responses"):
        key = a["request_id"], a["position"]
        if key not in used or a["exchange_id"] > used[key]["exchange_id"]:
            used[key] = a
    out = []
    for q in brute.rows(folder, "fetch_requests"):
        position, index, total = q["start_position"], 0, 0
        while position is not None:
            index, answer = index + 1, used.get((q["request_id"], position))
            if answer is None:
                out.append((q["request_id"], index, position, None, False, "retryable_failed", 0, None))
                break
            v = judge(q["vendor"], q["data_domain"], answer["http_status"], answer["body"], position, position, q["page_size"])
            total += v["records"]
            following = v["next"] if v["status"] == "completed" else None
            if q["vendor"] in HARVARD and v["doc"] and whole(v["doc"].get("count")) is not None and total >= v["doc"]["count"]:
                following = None
            following = following if following is not None and following > position else None
            out.append((q["request_id"], index, position, answer["exchange_id"], v["stored"], v["status"], v["records"], following))
            position = following
    return out
