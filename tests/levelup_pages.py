"""What a LevelUP page must hold, as tables of value kinds, and a walk over a page that names every fault."""

from __future__ import annotations

import datetime as dt
import re

#: Keys by kind of value. A trailing '?' allows null; every key is required.
SHAPES = {
    "course_catalog": {"count": "totalItems returnedItems offset", "size": "limit", "courses": "courses"},
    "learning_history": {"count": "totalItems returnedItems offset", "size": "limit", "enrollments": "enrollments"},
    "course": {
        "text": "id courseType name description categoryId", "text?": "certificateUrl", "date": "dateEdited dateAdded",
        "whole": "expireType activeStatus", "flag": "allowCourseEvaluation", "duration": "expireDuration", "list": "prices",
        "texts": "tagIds resourceIds editorIds competencyDefinitionIds prerequisiteCourseIds postEnrollmentCourseIds",
        "any": "notes externalId accessDate expiryDate audience goals vendor companyCost learnerCost companyTime learnerTime",
    },
    "duration": {"count": "years months days hours"},
    "enrollment": {
        "text": "id courseId courseName fullName jobTitle userId timeSpent", "text?": "certificateId",
        "date": "dateStarted dateEdited dateAdded", "date?": "dateCompleted dateExpires dateDue",
        "number": "progress score", "whole": "status", "flag": "acceptedTermsAndConditions isActive",
        "any": "courseVersionId enrollmentKeyId credits",
    },
}
#: The Python types of each plain kind and the code of a value of another type.
TYPES = {
    "text": ((str,), "string_type"), "date": ((str,), "string_type"), "whole": ((int,), "int_type"),
    "count": ((int,), "int_type"), "size": ((int,), "int_type"), "number": ((int, float), "float_type"),
    "flag": ((bool,), "bool_type"), "list": ((list,), "list_type"), "texts": ((list,), "list_type"),
    "courses": ((list,), "list_type"), "enrollments": ((list,), "list_type"),
}
ITEMS = {"texts": "text", "courses": "course", "enrollments": "enrollment"}


def spellings(name: str) -> list[str]:
    return [name, re.sub("[A-Z]", lambda m: "_" + m[0].lower(), name)]


def declared(shape: str) -> set[str]:
    """Every accepted spelling of a shape's keys."""
    return {s for names in SHAPES[shape].values() for name in names.split() for s in spellings(name)}


def _is_date(text: str) -> bool:
    try:
        return bool(dt.datetime.fromisoformat(text))
    except ValueError:
        return False


def faults(kind: str, value, path: tuple = ()) -> set[tuple[str, str]]:
    at = ".".join(map(str, path))
    if kind == "any" or (kind.endswith("?") and value is None):
        return set()
    kind = kind.rstrip("?")
    if kind in SHAPES:
        if not isinstance(value, dict):
            return {(at, "model_type")}
        found = set()
        for part, names in SHAPES[kind].items():
            for name in names.split():
                held = [value[s] for s in spellings(name) if s in value]
                inner = (*path, name)
                found |= faults(part, held[0], inner) if held else {(".".join(map(str, inner)), "missing")}
        return found
    types, code = TYPES[kind]
    if type(value) not in types:
        return {(at, code)}
    if kind in ITEMS:
        return {fault for i, item in enumerate(value) for fault in faults(ITEMS[kind], item, (*path, i))}
    broken = {"date": ("value_error", lambda v: not _is_date(v)), "count": ("greater_than_equal", lambda v: v < 0),
              "size": ("greater_than", lambda v: v <= 0)}.get(kind)
    return {(at, broken[0])} if broken and broken[1](value) else set()


def violations(domain: str, page) -> set[tuple[str, str]]:
    """All faults of a page; the counts are compared only where there is no other."""
    found = faults(domain, page)
    if found:
        return found
    total, returned = (next(page[s] for s in spellings(name) if s in page) for name in ("totalItems", "returnedItems"))
    held = len(page["courses" if domain == "course_catalog" else "enrollments"])
    return set() if returned == held <= total else {("", "value_error")}
