"""Record arrays of each feed: counting, exploding and taking course keys.

Each feed keeps its records under a known key of the response object. The
rule is data: a list of groups, each an ordered list of candidate paths. In a
group the first candidate holding an array wins; an empty array counts as
found. Most feeds have one group; the training-data feed adds two arrays.
A non-object root has no records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.json import as_array, as_string, kind, vget
from landfall.functions.text import strip_unicode

_INVENTORY = []
for _key in ("items", "employees", "skillProfiles", "profiles", "data"):
    _INVENTORY += [_key, f"{_key}.items"]

# (vendor, data_domain) -> groups of candidate record-array paths.
FEED_RECORD_ARRAYS: dict[tuple[str, str], list[list[str]]] = {
    ("levelup", "course_catalog"): [["courses"]],
    ("levelup", "learning_history"): [["enrollments"]],
    ("skillup", "skill_taxonomy"): [["items"]],
    ("skillup", "skill_inventory"): [_INVENTORY],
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

# The catalog feeds whose records name courses, and the key field of each.
COURSE_KEY_FEEDS = {"levelup": "courses", "coursera": "elements", "linkedin": "elements"}


def _group(doc: Column, candidates: list[str]) -> Column:
    """struct(array_path, records) of the first candidate holding an array, else null."""
    found = [
        F.when(as_array(vget(doc, "$." + p)).isNotNull(),
               F.struct(F.lit(p).alias("array_path"), as_array(vget(doc, "$." + p)).alias("records")))
        for p in candidates
    ]
    return F.coalesce(*found) if len(found) > 1 else found[0]


def _by_feed(build) -> Column:
    vendor, domain = F.col("vendor"), F.col("data_domain")
    out = None
    for (v, d), groups in FEED_RECORD_ARRAYS.items():
        cond = (vendor == v) & (domain == d)
        out = F.when(cond, build(groups)) if out is None else out.when(cond, build(groups))
    return out


def record_groups(doc: Column) -> Column:
    """array<struct<array_path, records>> of the feed's found record arrays (by vendor, domain)."""
    def build(groups):
        return F.filter(F.array(*[_group(doc, g) for g in groups]), lambda g: g.isNotNull())
    return F.coalesce(_by_feed(build), F.array().cast("array<struct<array_path:string,records:array<variant>>>"))


def records_count(doc: Column) -> Column:
    """Number of records: the length of the found array(s), 0 when none is found."""
    def build(groups):
        total = None
        for g in groups:
            n = F.coalesce(F.size(_group(doc, g).getField("records")), F.lit(0))
            total = n if total is None else total + n
        return total
    return F.coalesce(_by_feed(build), F.lit(0)).cast("bigint")


def explode_records(parsed: DataFrame, doc: str = "doc") -> DataFrame:
    """One row per element of the record arrays: array_path, 0-based pos, record variant."""
    groups = record_groups(F.col(doc))
    entries = F.flatten(F.transform(
        groups,
        lambda g: F.transform(g.getField("records"), lambda x, i: F.struct(
            g.getField("array_path").alias("array_path"), i.alias("pos"), x.alias("record"))),
    ))
    keep = [c for c in parsed.columns if c not in (doc, "body")]
    # explode_outer keeps the optimizer from pushing a copy of the array
    # computation into an inferred non-empty filter.
    exploded = parsed.select(*keep, F.explode_outer(entries).alias("e")).filter(F.col("e").isNotNull())
    return exploded.select(*keep, "e.array_path", F.col("e.pos").cast("int").alias("pos"), "e.record")


def _text_of(v: Column) -> Column:
    """A key as text: strings unchanged, numbers as decimal text, booleans as True/False."""
    k = kind(v)
    return (
        F.when(k == "string", F.try_variant_get(v, "$", "string"))
        .when(k == "boolean", F.when(F.try_variant_get(v, "$", "boolean"), F.lit("True")).otherwise(F.lit("False")))
        .when(k == "int", F.try_variant_get(v, "$", "bigint").cast("string"))
        .when(k == "float", F.try_variant_get(v, "$", "string"))
    )


def _falsy(v: Column) -> Column:
    """A strict reader's falsiness: missing, null, false, 0 and ''."""
    k = kind(v)
    return (
        k.isin("missing", "null")
        | ((k == "boolean") & ~F.coalesce(F.try_variant_get(v, "$", "boolean"), F.lit(False)))
        | (k.isin("int", "float") & (F.try_variant_get(v, "$", "double") == 0))
        | ((k == "string") & (F.try_variant_get(v, "$", "string") == ""))
        | ((k == "array") & (F.size(as_array(v)) == 0))
        | ((k == "object") & (F.schema_of_variant(v) == "OBJECT<>"))
    )


def course_key(vendor: Column, record: Column) -> Column:
    """The course key of a catalog record, or null when it has none.

    levelup: ``id``, or ``courseId`` when ``id`` is falsy; coursera:
    ``contentId``; linkedin: ``urn``. Strings stay untrimmed; numbers become
    decimal text; keys blank after trimming white space count as none.
    """
    levelup_id = vget(record, "$.id")
    levelup = F.when(_falsy(levelup_id), _text_of(vget(record, "$.courseId"))).otherwise(_text_of(levelup_id))
    key = (
        F.when(vendor == "levelup", levelup)
        .when(vendor == "coursera", _text_of(vget(record, "$.contentId")))
        .when(vendor == "linkedin", _text_of(vget(record, "$.urn")))
    )
    return _usable(key, record)


def _usable(key: Column, record: Column) -> Column:
    return F.when((kind(record) == "object") & (strip_unicode(key) != ""), key)


def text_key(value: Column, record: Column) -> Column:
    """A value of a record as its key, under the rules of :func:`course_key`."""
    return _usable(_text_of(value), record)


def extract_course_keys(records: DataFrame) -> DataFrame:
    """Course keys of catalog records; records without a usable key give no row."""
    return (
        records.withColumn("course_key", course_key(F.col("vendor"), F.col("record")))
        .filter(F.col("course_key").isNotNull())
    )


def excluded_vendor(record: Column, excluded: str) -> Column:
    """True for a non-object record or one whose string ``vendor`` is the excluded one.

    The comparison strips Unicode white space and folds case; null, missing
    and non-string vendors are kept.
    """
    vendor = as_string(vget(record, "$.vendor"))
    folded = F.lower(strip_unicode(vendor))
    matches = F.coalesce(folded == excluded.strip().lower(), F.lit(False))
    return (kind(record) != "object") | matches
