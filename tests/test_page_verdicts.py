"""Routing, recorded chains and completeness against plain-Python statements of their rules."""

from __future__ import annotations

import json
import math

import pytest

from landfall.operators import chains
from tests import brute_pages


def by_text(rows):
    return sorted(map(tuple, rows), key=str)


def test_a_chain_of_100000_pages_takes_few_rounds(spark, monkeypatch):
    pages = 100_000
    steps = spark.range(pages - 1).selectExpr("1L AS request_id", "id * 3 AS position", "(id + 1) * 3 AS next_position")
    rounds = []
    keep = chains.stored
    monkeypatch.setattr(chains, "stored", lambda df, name: rounds.append(name) or keep(df, name))
    found = chains.reached(spark.createDataFrame([(1, 0), (2, 0)], "request_id long, position long"), steps)
    counted = found.selectExpr("count(*)", "count_if(position = 3 * (page_index - 1))", "max(page_index)").first()
    assert tuple(counted) == (pages + 1, pages + 1, pages)
    assert rounds.count("jumps") <= math.log2(pages) + 2


def declared(vendor, domain, doc):
    paging = doc.get("paging")
    value = doc.get("totalItems") if vendor in ("levelup", "skillup") else doc.get("count") if vendor in brute_pages.HARVARD else (
        paging.get("total") if isinstance(paging, dict) else None)
    value = brute_pages.whole(value)
    return value if value is not None and 0 <= value < 1 << 63 else None
