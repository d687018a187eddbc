"""Paging audits: each feed's continuation rule applied to the pages that landed.

Every rule reads a landed page and says whether it is the last of its chain,
where the next page should start, and whether the cursor is malformed.
Comparing that with the next page that actually landed in the same chain
exposes gaps (the next page is not where the cursor pointed) and truncated
chains (nothing followed a page that was not last).

Chains can be very long: one course may hold a large share of all pages. The
"next landed page" and running totals are therefore computed per (chain,
offset bucket) with a second, much smaller window over bucket boundaries,
so no task ever holds a whole hot chain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landfall.functions.json import as_array, as_bool, as_int, as_string, bind, kind, vget, whole_number

# Bucket widths: row offsets advance by a page size, page numbers by one.
OFFSET_BUCKET = 1_000_000
PAGE_BUCKET = 10_000


def params(text: Column) -> Column:
    """Request parameters (JSON object text) as a variant."""
    return F.from_json(text, "variant")


def int_param(p: Column, name: str) -> Column:
    """A request parameter as a whole number: a JSON integer or a string of digits."""
    v = vget(p, f'$["{name}"]')
    s = as_string(v)
    return F.coalesce(as_int(v), F.when(s.rlike(r"^[0-9]+\z"), s.try_cast("bigint")))


def _join_buckets(df: DataFrame, buckets: DataFrame, chain: Sequence[str]) -> DataFrame:
    """Give each row its bucket's values; parts of a chain's key may be null, such as the course of a catalog."""
    keys = [*chain, "_bucket"]
    renamed = buckets.withColumnsRenamed({key: f"_key_{key}" for key in keys})
    same = [F.col(key).eqNullSafe(F.col(f"_key_{key}")) for key in keys]
    return df.join(renamed, same, "left").drop(*[f"_key_{key}" for key in keys])


def next_landed(df: DataFrame, chain: Sequence[str], order: str, width: int) -> DataFrame:
    """Add ``next_landed``: the chain's next value of ``order`` after this row, or null."""
    bucket = F.floor(F.col(order) / F.lit(width))
    df = df.withColumn("_bucket", bucket)
    within = Window.partitionBy(*chain, "_bucket").orderBy(order)
    df = df.withColumn("_next_in_bucket", F.lead(order).over(within))
    firsts = df.groupBy(*chain, "_bucket").agg(F.min(order).alias("_first"))
    following = Window.partitionBy(*chain).orderBy("_bucket")
    firsts = firsts.withColumn("_next_bucket_first", F.lead("_first").over(following)).drop("_first")
    joined = _join_buckets(df, firsts, chain)
    return joined.withColumn(
        "next_landed", F.coalesce(F.col("_next_in_bucket"), F.col("_next_bucket_first"))
    ).drop("_bucket", "_next_in_bucket", "_next_bucket_first")


def running_total(df: DataFrame, chain: Sequence[str], order: str, value: str, width: int, name: str) -> DataFrame:
    """Add ``name``: ``value`` summed over the chain up to and including this row."""
    df = df.withColumn("_bucket", F.floor(F.col(order) / F.lit(width)))
    within = Window.partitionBy(*chain, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("_in_bucket", F.sum(value).over(within))
    sums = df.groupBy(*chain, "_bucket").agg(F.sum(value).alias("_bucket_sum"))
    before = Window.partitionBy(*chain).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("_before", F.coalesce(F.sum("_bucket_sum").over(before), F.lit(0))).drop("_bucket_sum")
    joined = _join_buckets(df, sums, chain)
    return joined.withColumn(name, (F.col("_before") + F.col("_in_bucket")).cast("bigint")).drop(
        "_bucket", "_in_bucket", "_before"
    )


def gaps(df: DataFrame, next_col: str, error_col: str | None = None) -> DataFrame:
    """Add ``gap`` and ``truncated`` from is_last, the expected next value and next_landed."""
    open_page = ~F.coalesce(F.col("is_last"), F.lit(True))
    if error_col is not None:
        open_page = open_page & ~F.coalesce(F.col(error_col), F.lit(False))
    gap = open_page & F.col("next_landed").isNotNull() & ~F.col("next_landed").eqNullSafe(F.col(next_col))
    truncated = open_page & F.col("next_landed").isNull()
    return df.withColumn("gap", F.coalesce(gap, F.lit(False))).withColumn(
        "truncated", F.coalesce(truncated, F.lit(False))
    )


def query_starts(url: Column) -> Column:
    """The non-blank 'start' values of a URL's query part, percent-decoded."""
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    pairs = F.split(query, "&")
    named = F.filter(pairs, lambda p: p.startswith("start=") & (F.length(p) > 6))
    return F.transform(named, lambda p: F.try_url_decode(F.substr(p, F.lit(7))))


def single_start(url: Column) -> Column:
    """The one all-digit 'start' of a URL's query, else null."""
    def only(starts: Column) -> Column:
        first = F.try_element_at(starts, F.lit(1))
        return F.when((F.size(starts) == 1) & first.rlike(r"^[0-9]+\z"), first.try_cast("bigint"))

    return bind(query_starts(url), only)


# Continuation rules. Each takes the parsed page and returns named columns.

def offset_rule(doc: Column, offset: Column, size: Column, records: Column) -> dict[str, Column]:
    """Row offsets with item totals: stop at zero returned or the total, else on a short page."""
    total = as_int(vget(doc, "$.totalItems"), bool_as_int=True)
    returned = as_int(vget(doc, "$.returnedItems"), bool_as_int=True)
    declared = total.isNotNull() & returned.isNotNull()
    is_last = F.when(declared, (returned == 0) | (offset + returned >= total)).otherwise(records < size)
    return {"is_last": is_last, "next": F.when(~is_last, offset + size)}


def flag_rule(doc: Column, page: Column) -> dict[str, Column]:
    """A boolean next-page flag decides alone; anything else is a cursor error."""
    flag = as_bool(vget(doc, "$.hasNextPage"))
    error = flag.isNull()
    return {
        "cursor_error": error,
        "is_last": F.when(~error, ~flag),
        "next": F.when(~error & flag, page + 1),
    }


def metadata_of(doc: Column) -> Column:
    """The first of pagination, metadata, meta that is an object, else the root."""
    out = doc
    for key in ("meta", "metadata", "pagination"):
        v = vget(doc, f"$.{key}")
        out = F.when(kind(v) == "object", v).otherwise(out)
    return out


def metadata_rule(doc: Column, page: Column, size: Column, records: Column) -> dict[str, Column]:
    """Flag if boolean; else page number against total pages; else a short page."""
    def stops(found: Column) -> Column:
        return (F.when(found["flag"].isNotNull(), ~found["flag"])
                .when(found["number"].isNotNull() & found["pages"].isNotNull(), found["number"] >= found["pages"])
                .otherwise(records < size))

    is_last = bind(bind(metadata_of(doc), lambda meta: F.struct(
        as_bool(vget(meta, "$.hasNextPage")).alias("flag"),
        F.when(vget(meta, "$.pageNumber").isNull(), page).otherwise(as_int(vget(meta, "$.pageNumber"), bool_as_int=True)).alias("number"),
        as_int(vget(meta, "$.totalPages"), bool_as_int=True).alias("pages"))), stops)
    return {"is_last": is_last, "next": F.when(~is_last, page + 1)}


def report_rule(doc: Column, page: Column, size: Column, records: Column) -> dict[str, Column]:
    """A false flag or the page total stops the chain even against a true flag."""
    flag = as_bool(vget(doc, "$.hasNextPage"))
    total = as_int(vget(doc, "$.totalPages"), bool_as_int=True)
    is_last = (
        F.when(flag == F.lit(False), F.lit(True))
        .when(total.isNotNull() & (page >= total), F.lit(True))
        .when(flag == F.lit(True), F.lit(False))
        .when(total.isNotNull(), page >= total)
        .otherwise(records < size)
    )
    return {"is_last": is_last, "next": F.when(~is_last, page + 1)}


def page_count_rule(doc: Column, page: Column) -> dict[str, Column]:
    """The declared number of pages, a non-negative non-boolean integer, decides."""
    meta = vget(doc, "$.meta")
    pages = whole_number(vget(meta, "$.numberOfPages"))
    error = (kind(meta) != "object") | pages.isNull() | (pages < 0)
    is_last = F.when(~error, page >= pages)
    return {"cursor_error": error, "is_last": is_last, "next": F.when(~error & ~is_last, page + 1)}


def cursor_rule(doc: Column, start: Column) -> dict[str, Column]:
    """A next cursor: integer, digit string or URL with one numeric start; it must advance."""
    paging = vget(doc, "$.paging")
    nxt = vget(paging, "$.next")
    k = kind(nxt)
    text = as_string(nxt)
    stop = (
        (kind(paging) != "object") | k.isin("missing", "null")
        | ((k == "string") & (text == "")) | ((k == "boolean") & (as_bool(nxt) == F.lit(False)))
    )
    value = (
        F.when(k == "int", as_int(nxt))
        .when((k == "string") & text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))
        .when(k == "string", single_start(text))
    )
    error = ~stop & (value.isNull() | (value <= start))
    return {
        "is_last": stop,
        "cursor_error": F.coalesce(error, F.lit(True)) & ~stop,
        "next": F.when(~stop & ~error, value),
    }


def link_rule(doc: Column, start: Column) -> dict[str, Column]:
    """The first object link with rel 'next' must carry one numeric start that advances."""
    paging = vget(doc, "$.paging")
    links = as_array(vget(paging, "$.links"))
    bad_shape = (kind(paging) != "object") | links.isNull()
    nexts = F.filter(
        F.coalesce(links, F.array()),
        lambda l: (kind(l) == "object") & F.coalesce(as_string(vget(l, "$.rel")) == "next", F.lit(False)),
    )
    first = F.try_element_at(nexts, F.lit(1))
    has_next = F.size(nexts) > 0
    value = single_start(as_string(vget(first, "$.href")))
    error = bad_shape | (has_next & (value.isNull() | (value <= start)))
    error = F.coalesce(error, F.lit(True))
    is_last = F.when(~bad_shape, ~has_next)
    return {"cursor_error": error, "is_last": is_last, "next": F.when(~error & has_next, value)}


def count_rule(doc: Column, offset: Column, size: Column, records: Column, running: Column) -> dict[str, Column]:
    """Stop on an empty page or when the running record total reaches the declared count."""
    count = as_int(vget(doc, "$.count"))
    is_last = (records == 0) | (count.isNotNull() & (running >= count))
    return {"is_last": F.coalesce(is_last, F.lit(False)), "next": F.when(~is_last, offset + size)}
