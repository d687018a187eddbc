"""Strict record contracts of the LevelUP feeds: violations by path and code, and drift.

Every key of a contract is required, even where null is allowed; extra keys
are allowed and reported as drift, never as errors. A key also matches under
its snake_case spelling. Violations name the path (``courses.0.name``,
``courses.2.tagIds.1``) and a code, never the value. When nothing else is
wrong, the envelope's counts must agree with its array.

The rules compile to one array of ``when`` structs per record, which is
filtered and exploded: the whole check is a projection, with no shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.iso import is_iso_datetime
from landfall.functions.json import as_array, as_object, kind, vget

# Field kinds of the contracts.
STR, STR_OR_NULL, ISO, ISO_OR_NULL, INT, FLOAT, BOOL, STR_LIST, LIST, ANY, DURATION = (
    "str", "str_or_null", "iso", "iso_or_null", "int", "float", "bool", "str_list", "list", "any", "duration",
)

# Course contract, 30 fields.
COURSE_FIELDS = {
    "id": STR, "courseType": STR, "name": STR, "description": STR, "categoryId": STR,
    "certificateUrl": STR_OR_NULL,
    "dateEdited": ISO, "dateAdded": ISO,
    "expireType": INT, "activeStatus": INT,
    "allowCourseEvaluation": BOOL,
    "expireDuration": DURATION,
    "tagIds": STR_LIST, "resourceIds": STR_LIST, "editorIds": STR_LIST,
    "competencyDefinitionIds": STR_LIST, "prerequisiteCourseIds": STR_LIST, "postEnrollmentCourseIds": STR_LIST,
    "prices": LIST,
    "notes": ANY, "externalId": ANY, "accessDate": ANY, "expiryDate": ANY, "audience": ANY, "goals": ANY,
    "vendor": ANY, "companyCost": ANY, "learnerCost": ANY, "companyTime": ANY, "learnerTime": ANY,
}

# Enrollment contract, 22 fields.
ENROLLMENT_FIELDS = {
    "id": STR, "courseId": STR, "courseName": STR, "fullName": STR, "jobTitle": STR, "userId": STR,
    "timeSpent": STR,
    "certificateId": STR_OR_NULL,
    "dateStarted": ISO, "dateEdited": ISO, "dateAdded": ISO,
    "dateCompleted": ISO_OR_NULL, "dateExpires": ISO_OR_NULL, "dateDue": ISO_OR_NULL,
    "progress": FLOAT, "score": FLOAT,
    "status": INT,
    "acceptedTermsAndConditions": BOOL, "isActive": BOOL,
    "courseVersionId": ANY, "enrollmentKeyId": ANY, "credits": ANY,
}

DURATION_FIELDS = ("years", "months", "days", "hours")

# Envelope: name -> minimum (None for the record array).
ENVELOPE_COUNTS = {"totalItems": 0, "returnedItems": 0, "limit": 1, "offset": 0}

CONTRACTS = {
    "course_catalog": ("courses", COURSE_FIELDS),
    "learning_history": ("enrollments", ENROLLMENT_FIELDS),
}


def snake(name: str) -> str:
    """The snake_case spelling of a camelCase key."""
    return re.sub(r"(?<!^)([A-Z])", r"_\1", name).lower()


def lookup(obj: Column, name: str) -> Column:
    """A key's value under its camelCase spelling, else its snake_case one; null when absent."""
    alias = snake(name)
    value = vget(obj, f'$["{name}"]')
    return value if alias == name else F.coalesce(value, vget(obj, f'$["{alias}"]'))


def _v(path: Column, code: str, cond: Column) -> Column:
    return F.when(cond, F.struct(path.alias("path"), F.lit(code).alias("code")))


def _count_rules(k: Column, n: Column, path: Column, minimum: int) -> list[Column]:
    """Rules of a required non-negative (or positive) integer, from its kind and value."""
    code = "greater_than" if minimum > 0 else "greater_than_equal"
    return [
        _v(path, "missing", k == "missing"),
        _v(path, "int_type", ~k.isin("missing", "int")),
        _v(path, code, (k == "int") & (n < minimum)),
    ]


def _field_rules(k: Column, text: Column, path: Column, spec: str) -> list[Column]:
    """Rules of one contract field from its precomputed kind (and string text for dates)."""
    missing = _v(path, "missing", k == "missing")
    present = k != "missing"
    if spec == ANY:
        return [missing]
    if spec == STR:
        return [missing, _v(path, "string_type", present & (k != "string"))]
    if spec == STR_OR_NULL:
        return [missing, _v(path, "string_type", present & ~k.isin("string", "null"))]
    if spec in (ISO, ISO_OR_NULL):
        allowed = ["string"] + (["null"] if spec == ISO_OR_NULL else [])
        return [
            missing,
            _v(path, "string_type", present & ~k.isin(*allowed)),
            _v(path, "value_error", (k == "string") & ~is_iso_datetime(text)),
        ]
    if spec == INT:
        return [missing, _v(path, "int_type", present & (k != "int"))]
    if spec == FLOAT:
        return [missing, _v(path, "float_type", present & ~k.isin("int", "float"))]
    if spec == BOOL:
        return [missing, _v(path, "bool_type", present & (k != "boolean"))]
    if spec in (LIST, STR_LIST):
        return [missing, _v(path, "list_type", present & (k != "array"))]
    if spec == DURATION:
        return [missing, _v(path, "model_type", present & (k != "object"))]
    raise ValueError(spec)


def _record_stages(records: Column, fields: dict[str, str]) -> Column:
    """Per record, each field's value, kind, text and parts computed once.

    Higher-order functions get no common-subexpression elimination, so every
    expensive expression is materialised as a struct field by one stage and
    only read by the next.
    """
    names = list(fields)
    idx = {name: i for i, name in enumerate(names)}
    a = F.transform(records, lambda r: F.struct(r.alias("r"), kind(r).alias("rk")))
    b = F.transform(a, lambda x: F.struct(
        x["rk"].alias("rk"),
        *[F.when(x["rk"] == "object", lookup(x["r"], n)).alias(f"v{idx[n]}") for n in names],
    ))

    def stage_c(x):
        cols = [x["rk"].alias("rk")]
        for n in names:
            v = x[f"v{idx[n]}"]
            cols.append(kind(v).alias(f"k{idx[n]}"))
            if fields[n] in (ISO, ISO_OR_NULL):
                cols.append(F.try_variant_get(v, "$", "string").alias(f"s{idx[n]}"))
            if fields[n] == STR_LIST:
                cols.append(as_array(v).alias(f"a{idx[n]}"))
            if fields[n] == DURATION:
                for p in DURATION_FIELDS:
                    cols.append(lookup(v, p).alias(f"d{idx[n]}_{p}"))
        return F.struct(*cols)

    c = F.transform(b, stage_c)

    def stage_d(x):
        cols = [x["rk"].alias("rk")]
        for n in names:
            i = idx[n]
            cols.append(x[f"k{i}"].alias(f"k{i}"))
            if fields[n] in (ISO, ISO_OR_NULL):
                cols.append(x[f"s{i}"].alias(f"s{i}"))
            if fields[n] == STR_LIST:
                cols.append(F.transform(x[f"a{i}"], lambda e: kind(e) == "string").alias(f"a{i}"))
            if fields[n] == DURATION:
                for p in DURATION_FIELDS:
                    dv = x[f"d{i}_{p}"]
                    cols.append(kind(dv).alias(f"dk{i}_{p}"))
                    cols.append(F.try_variant_get(dv, "$", "bigint").alias(f"dn{i}_{p}"))
        return F.struct(*cols)

    return F.transform(c, stage_d)


def _element_rule(path: Column):
    def rule(ok: Column, j: Column) -> Column:
        return _v(F.concat(path, F.lit("."), j.cast("string")), "string_type", ~ok)
    return rule


def record_violations(staged: Column, prefix: Column, fields: dict[str, str]) -> Column:
    """array<struct<path, code>> of one staged record's violations (empty when valid)."""
    x = staged
    is_obj = x["rk"] == "object"
    scalar: list[Column] = [_v(prefix, "model_type", ~is_obj)]
    lists: list[Column] = []
    for i, (name, spec) in enumerate(fields.items()):
        path = F.concat(prefix, F.lit("." + name))
        k = x[f"k{i}"]
        text = x[f"s{i}"] if spec in (ISO, ISO_OR_NULL) else None
        scalar += [F.when(is_obj, r) for r in _field_rules(k, text, path, spec)]
        if spec == DURATION:
            for p in DURATION_FIELDS:
                sub = _count_rules(x[f"dk{i}_{p}"], x[f"dn{i}_{p}"], F.concat(path, F.lit("." + p)), 0)
                scalar += [F.when(is_obj & (k == "object"), r) for r in sub]
        if spec == STR_LIST:
            checks = F.coalesce(x[f"a{i}"], F.array().cast("array<boolean>"))
            lists.append(F.transform(checks, _element_rule(path)))
    found = F.concat(F.array(*scalar), *lists) if lists else F.array(*scalar)
    return F.filter(found, lambda v: v.isNotNull())


def _envelope_rules(root_kind: Column, array_key: str) -> Column:
    """array<struct<path, code>> of the envelope's own violations, from staged columns."""
    is_obj = root_kind == "object"
    rules = [_v(F.lit(""), "model_type", ~is_obj)]
    for i, (name, minimum) in enumerate(ENVELOPE_COUNTS.items()):
        sub = _count_rules(F.col(f"_envk{i}"), F.col(f"_envn{i}"), F.lit(name), minimum)
        rules += [F.when(is_obj, r) for r in sub]
    rules += [
        F.when(is_obj, _v(F.lit(array_key), "missing", ~F.col("_has_array"))),
        F.when(is_obj, _v(F.lit(array_key), "list_type", F.col("_has_array") & F.col("_records").isNull())),
    ]
    return F.filter(F.array(*rules), lambda v: v.isNotNull())


def with_violations(pages: DataFrame, domain: str, doc: str = "doc") -> DataFrame:
    """Add ``violations`` (array<struct<path, code>>) of the domain's contract, once per page.

    The check runs as a chain of projections, each materialising what the
    next one reads several times.
    """
    array_key, fields = CONTRACTS[domain]
    d = F.col(doc)
    arr = lookup(d, array_key)
    envelope = list(ENVELOPE_COUNTS)
    step1 = pages.select(
        "*", as_array(arr).alias("_records"), arr.isNotNull().alias("_has_array"),
        *[lookup(d, n).alias(f"_env{i}") for i, n in enumerate(envelope)],
    )
    step2 = step1.select(
        "*",
        *[kind(F.col(f"_env{i}")).alias(f"_envk{i}") for i in range(len(envelope))],
        *[F.try_variant_get(F.col(f"_env{i}"), "$", "bigint").alias(f"_envn{i}") for i in range(len(envelope))],
    )
    staged = _record_stages(F.coalesce(F.col("_records"), F.array()), fields)
    per_record = F.transform(
        staged,
        lambda x, i: record_violations(x, F.concat(F.lit(array_key + "."), i.cast("string")), fields),
    )
    step3 = step2.select(
        "*", F.concat(_envelope_rules(F.col(f"{doc}_kind"), array_key), F.flatten(per_record)).alias("_found")
    )
    total, returned = F.col("_envn0"), F.col("_envn1")
    counts_wrong = (returned != F.size(F.col("_records"))) | (total < returned)
    checked = F.when(
        (F.size(F.col("_found")) == 0) & F.coalesce(counts_wrong, F.lit(False)),
        F.array(F.struct(F.lit("").alias("path"), F.lit("value_error").alias("code"))),
    ).otherwise(F.col("_found"))
    return step3.select(*pages.columns, checked.alias("violations"))


def violations(pages: DataFrame, domain: str, doc: str = "doc") -> DataFrame:
    """(response_id, path, code) for every violation of the domain's contract."""
    found = with_violations(pages, domain, doc)
    # explode_outer: a plain explode lets the optimizer infer a non-empty filter
    # and push a second copy of the whole check below the projections.
    exploded = found.select("response_id", F.explode_outer("violations").alias("v"))
    return exploded.filter(F.col("v").isNotNull()).select("response_id", "v.path", "v.code")


def valid_pages(pages: DataFrame, domain: str, doc: str = "doc") -> DataFrame:
    """The pages that satisfy the domain's contract."""
    return with_violations(pages, domain, doc).filter(F.size("violations") == 0).drop("violations")


def drift_paths(doc: Column, domain: str) -> Column:
    """array<string> of undeclared key paths of a valid page, at envelope, record and duration level."""
    array_key, fields = CONTRACTS[domain]

    def declared(names) -> Column:
        spelled = sorted({n for name in names for n in (name, snake(name))})
        return F.array(*[F.lit(n) for n in spelled])

    def extra(obj: Column, names) -> Column:
        return F.array_except(F.coalesce(F.map_keys(as_object(obj)), F.array().cast("array<string>")),
                              declared(names))

    env = extra(doc, list(ENVELOPE_COUNTS) + [array_key])
    records = F.coalesce(as_array(lookup(doc, array_key)), F.array())

    def per_record(r, i):
        prefix = F.concat(F.lit(array_key + "."), i.cast("string"), F.lit("."))
        own = F.transform(extra(r, fields), lambda k: F.concat(prefix, k))
        if "expireDuration" not in fields:
            return own
        dur = lookup(r, "expireDuration")
        nested = F.transform(extra(dur, DURATION_FIELDS),
                             lambda k: F.concat(prefix, F.lit("expireDuration."), k))
        return F.concat(own, nested)

    return F.concat(env, F.flatten(F.transform(records, per_record)))
