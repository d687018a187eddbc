"""Text operators against brute force on small rows made up here, odd rows included."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from landfall.llm import (components, languages, licenses, lines, mixing, near_duplicates, quality, sampling, secrets,
                          toxicity, urls)

SCHEMA = "doc_id long, text string, lang string, source string, quality string, mix string"
WORDS = "river stone cloud amber field north quiet lamp paper glass iron maple".split()


def prose(seed: int, length: int) -> str:
    """Made-up sentences that differ by seed."""
    picked = [WORDS[(seed * 7 + i * i + i // 3) % len(WORDS)] + str((seed + i) % 17) for i in range(length)]
    return " ".join(word + ("." if i % 9 == 8 else "") for i, word in enumerate(picked)) + "."


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base = prose(1, 120)
    return [None, "", "one", "one two", "one two", base, base, base.replace("river", "delta", 1), prose(2, 80),
            prose(3, 60) + "\nShared closing line.", prose(4, 60) + "\n shared CLOSING line. ", prose(5, 60) + "\nShared closing line.",
            "go go go go " * 40, "a | b | c | d\n" * 30, "été ÉTÉ \U0001f600   end", "x" * 200_000]


@pytest.fixture(scope="module")
def documents(spark, texts):
    """Extra columns carry names that operators use themselves."""
    rows = [(i, text, "en" if i % 2 else None, ["a", None, "b"][i % 3], "extra", "extra") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_quality_measures_and_verdicts(documents, texts):
    found = {row["document"]["doc_id"]: row["quality"] for row in quality.measure(documents).collect()}
    for i, text in enumerate(texts):
        tokens = words(text)
        triples = Counter(zip(tokens, tokens[1:], tokens[2:]))
        repeated = {k + j for k in range(len(tokens) - 2) if triples[tuple(tokens[k : k + 3])] > 1 for j in range(3)}
        assert (found[i]["n_words"], found[i]["word_chars"], found[i]["n_repeat_words"]) == (
            len(tokens), sum(map(len, tokens)), len(repeated))
    kept = {i for i in found if found[i]["kept"]}
    assert {5, 8, 9} <= kept and not kept & {0, 1, 2, 12, 13}
    assert quality.clean(documents).columns == documents.columns


def test_lines_shared_by_enough_documents_go(documents, texts):
    every = {r["document"]["doc_id"]: r for r in lines.drop_repeated(documents, min_documents=3).collect()}
    first = {r["document"]["doc_id"]: r for r in lines.drop_repeated(documents, min_documents=3, keep_first=True).collect()}
    keys = [[lower(line).strip(" \t\n\x0b\x0c\r") for line in (text or "").split("\n")] for text in texts]
    held = Counter(key for row in keys for key in set(row) if key)
    for i, text in enumerate(texts):
        gone = [bool(key) and held[key] >= 3 for key in keys[i]]
        assert every[i]["report"]["n_dropped"] == sum(gone)
        left = "\n".join(line for line, drop in zip((text or "").split("\n"), gone) if not drop)
        assert (every[i]["document"]["text"] or "") == left
    assert [first[i]["report"]["n_dropped"] for i in (9, 10, 11)] == [0, 1, 1]


def test_pipeline_keeps_a_passage_of_two_documents_once(spark):
    """The passage stays in its first document; a near copy goes whole and leaves no edited lines behind."""
    def numbered(name: str, count: int) -> list[str]:
        return [" ".join(f"{name}{i}x{j}" for j in range(60)) for i in range(count)]

    passage, long = numbered("passage", 1), numbered("long", 20)
    edited = [line.replace("x30", "y30") if i < 3 else line for i, line in enumerate(long)]
    rows = {1: numbered("one", 2) + passage, 2: passage + numbered("two", 2), 3: long, 4: edited, 5: passage + ["a short rest"]}
    documents = spark.createDataFrame([(i, "\n".join(text)) for i, text in rows.items()], "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, corpus_pipeline.drop_shared_lines(spark, documents, ""), "")
    assert {r["doc_id"]: r["text"].split("\n") for r in left.collect()} == {1: rows[1], 2: rows[2][1:], 3: long}


def all_pairs(texts: list[str | None], width: int, percent: int) -> dict[int, tuple[int, int]]:
    """Set size and smallest reachable row of each text, by comparing every text with every other."""
    sets = []
    for text in texts:
        tokens = words(lower(text or ""))
        size = min(width, len(tokens))
        sets.append({tuple(tokens[k : k + size]) for k in range(len(tokens) - size + 1)} if tokens else set())
    label = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    return {i: (len(sets[i]), label[i]) for i in range(len(texts))}


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80)])
def test_near_duplicate_groups_match_all_pairs(documents, texts, width, percent):
    rows = near_duplicates.groups(documents, width, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == all_pairs(texts, width, percent)


def test_crowd_of_near_copies_matches_all_pairs(spark, monkeypatch):
    """Copies of one text with some words changed: some link, most don't, and all meet in the same regions."""
    monkeypatch.setattr(near_duplicates, "CROWDED_FROM", 2)
    draw = random.Random(5)
    texts = []
    for copy in range(260):
        tokens = [f"w{i}" for i in range(draw.choice([100, 118, 120]))]
        for place in draw.sample(range(len(tokens)), draw.randrange(1, 8)):
            tokens[place] = draw.choice(["red", "green", f"new{copy}"])
        texts.append(" ".join(tokens))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    expected = all_pairs(texts, 4, 85)
    assert 20 < len({component for _, component in expected.values()}) < 240
    rows = near_duplicates.groups(documents, 4, 85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == expected


def test_small_crowd_is_compared_without_dividing_it(spark, monkeypatch):
    """A few near copies among many other texts leave few comparisons for each document, less work than another division."""
    monkeypatch.setattr(near_duplicates, "CROWDED_FROM", 2)
    monkeypatch.setattr(near_duplicates, "divided", lambda *_: pytest.fail("regions were divided again"))
    draw = random.Random(7)
    texts = [" ".join(f"other{i}x{k}" for k in range(20)) for i in range(150)]
    for copy in range(12):
        tokens = [f"w{i}" for i in range(100)]
        for place in draw.sample(range(len(tokens)), draw.choice([1, 3, 5])):
            tokens[place] = f"new{copy}"
        texts.append(" ".join(tokens))
    rows = near_duplicates.groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 4, 85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == all_pairs(texts, 4, 85)


def test_search_for_components_reads_fewer_edges_each_round(spark, monkeypatch):
    """A long chain, a star and a single edge: links inside what is already one group are not read again."""
    write, read = components.stored, []

    def counted(df, name):
        out = write(df, name)
        if name == "edges":
            read.append(out.count())
        return out

    monkeypatch.setattr(components, "stored", counted)
    edges = [(i, i + 1) for i in range(300)] + [(700, i) for i in range(500, 700)] + [(901, 900)]
    rows = components.connected(spark.createDataFrame(edges, "a long, b long")).collect()
    expected = {**dict.fromkeys(range(301), 0), **dict.fromkeys(range(500, 701), 500), 900: 900, 901: 900}
    assert len(rows) == len(expected) and {r["node"]: r["label"] for r in rows} == expected
    assert read[-1] == 0 and sum(read) < 2 * len(edges)


def test_long_near_duplicates_link_across_signature_lengths(spark):
    """Signatures double at 1,024 n-grams; documents on both sides of such a step are still compared rightly."""
    numbers = [str(i) for i in range(5000)]
    rows = [(1, numbers[:1000]), (2, numbers[:1100]), (3, numbers[:4000]), (4, numbers[100:4300]), (5, numbers[2500:])]
    documents = spark.createDataFrame([(i, " ".join(text)) for i, text in rows], "doc_id long, text string")
    found = near_duplicates.groups(documents, 4, 85).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5}


def test_longest_url_rule_wins(spark):
    cases = {"http://a.net/x": "net/", "https://WWW.Example.NET/en/1?q": "example.net/en/", "http://xexample.com/de/": None,
             "http://example.com/de/7#t": "example.com/de/", "http://net": None, "no scheme": None, None: None, "http://x.org/fr/": "org/fr/"}
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    found = {r["page_id"]: r["rule"] for r in urls.judge(pages, "page_id", "url", urls.SITE_RULES).collect()}
    assert found == dict(enumerate(cases.values()))


def test_secrets_are_scanned_once_and_found_on_all_paths(spark):
    # These credentials are made up for the test.
    leak = "x password = 'abc123def' and AKIA" + "A1" * 10 + " " + "0f" * 16 + " token: ab"
    paths = spark.createDataFrame([(1, leak), (2, leak), (3, None), (4, "token: token : abcdefgh")], "doc_id long, text string")
    ledger = secrets.scan_unseen(paths).cache()
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["secrets"]] for r in secrets.findings(paths, ledger).collect()}
    assert found[1] == found[2] == [
        ("assign", 2, leak.index("' and")), ("access", leak.index("AKIA"), leak.index(" 0f")), ("hex", leak.index("0f"), leak.index(" token: ab"))]
    assert found[3] == found[4] == []
    assert ledger.count() == 3 and secrets.scan_unseen(paths, ledger).count() == 0
    newer = (*secrets.ALL_RULES[:-1], secrets.SecretRule("word", "password", version=2))
    update = secrets.scan_unseen(paths, ledger, newer).cache()
    assert [r["rules"] for r in update.collect()] == [["word@2"]] * 3
    again = secrets.findings(paths.withColumn("secrets", F.lit(1)), ledger.union(update), newer)
    assert again.columns == ["doc_id", "text", "secrets"]
    assert [s["kind"] for s in again.filter("doc_id = 1").first()["secrets"]] == ["assign", "word", "access", "hex"]


def test_findings_of_an_old_rule_version_end_with_it(spark):
    # These codes are made up for the test.
    paths = spark.createDataFrame([(1, "code aa11 and code bb22")], "doc_id long, text string")
    old, new = (secrets.SecretRule("code", pattern, version=version) for version, pattern in ((1, "(aa11)"), (2, "(bb22)")))
    ledger = secrets.scan_unseen(paths, None, (old,)).cache()
    ledger = ledger.union(secrets.scan_unseen(paths, ledger, (new,)))
    assert [s["start"] for s in secrets.findings(paths, ledger, (new,)).first()["secrets"]] == [19]
    assert [s["start"] for s in secrets.findings(paths, ledger, (old,)).first()["secrets"]] == [5]


def test_mix_meets_its_targets(documents, texts):
    rows = [{**r["mix"].asDict(), "source": r["document"]["source"]} for r in mixing.mix(documents).collect()]
    assert sum(r["size"] for r in rows) == sum(len(words(t)) for t in texts)
    assert all(0 <= r["copies"] <= 2 for r in rows)
    for source in ("a", "b", None):
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own)


def test_knapsack_is_exact():
    for budget in range(40):
        available = {3: 2, 7: 3, 11: 1}
        best = max(3 * a + 7 * b + 11 * c for a in range(3) for b in range(4) for c in range(2) if 3 * a + 7 * b + 11 * c <= budget)
        taken = mixing.knapsack(budget, available)
        assert sum(size * count for size, count in taken.items()) == best
        assert all(count <= available[size] for size, count in taken.items())


def test_license_phrases_and_notices(spark):
    rows = [(1, "Released under the MIT License. See the Apache-License, too."), (2, None), (3, "mit of license"),
            (4, "Permission is hereby granted, free of charge, to any person obtaining a copy of the software")]
    found = {r["doc_id"]: r for r in licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[1][name] for name in ("n_words", "n_base", "first_word", "last_word", "base_labels")] == [10, 2, 3, 7, "apache,mit"]
    assert (found[2]["n_words"], found[2]["first_word"], found[3]["labels"], found[4]["labels"]) == (0, None, "", "mit")


def test_segmentations_add_up():
    """The forward pass equals the sum over all ways to cut a word."""
    model = languages.fit([b"a", b"b", b"ab", b"ba"], ["ab ab ba aab"], ["x"])
    words_ = languages.tokenize(languages.pa.array(["aba"]), languages.LETTERS)
    chance = {piece: model.chances[model.find(languages.byte_hashes([piece]))[0], 0] for piece in (b"a", b"b", b"ab", b"ba")}
    total = chance[b"a"] * chance[b"b"] * chance[b"a"] + chance[b"ab"] * chance[b"a"] + chance[b"a"] * chance[b"ba"]
    score = languages.word_scores(model, words_, words_.starts, words_.ends)[0, 0]
    assert score == pytest.approx(languages.np.log(total))


def test_sample_holds_long_texts_and_counts_copies_once(spark):
    rows = [("book " * 100 + str(i), "long") for i in range(5)] + [("copy", "copied")] * 2000
    rows += [(f"text {i}", "copied") for i in range(9)] + [(f"short {i}", "both") for i in range(10)] + [("both " * 100, "both")]
    drawn = sampling.labelled_sample(spark.createDataFrame(rows, "text string, lang string"), "lang", 10, 50).collect()
    assert Counter(r["lang"] for r in drawn) == {"long": 1, "copied": 10, "both": 10}
    assert {r["text"] for r in drawn if r["lang"] == "long"} == {("book " * 100)[:100]}


def test_languages_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = languages.document_languages(spark, folder).filter("held_out").join(truth, "doc_id").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.95 * len(rows) > 0


def test_clauses_weigh_context():
    insult, negation, target, other = (toxicity.INSULT, 0.95), (toxicity.NEGATION, 0.0), (toxicity.TARGET, 0.0), (toxicity.OTHER, 0.0)
    plain = toxicity.clause_strength([other, insult])
    assert toxicity.clause_strength([target, insult]) > plain > toxicity.clause_strength([negation, other, insult])
    assert toxicity.clause_strength([(toxicity.THREAT, 0.0), target]) > 0.7 > toxicity.clause_strength([(toxicity.THREAT, 0.0), other])


def test_rare_insults_are_learned_from_large_samples():
    """The texts and the insult "zorvik" are made up for this test."""
    toxic = [f"{prose(i, 12)} {'zorvik' if i < 20 else 'idiot'}" for i in range(2000)]
    clean = [f"{prose(i, 12)} {'velmora' if i < 4 else ''}" for i in range(2000)]
    toxic[30] += " velmora"
    lexicon = toxicity.learn(toxic + clean, [1] * 2000 + [0] * 2000)
    known = lexicon.lookup(toxicity.byte_hashes([b"zorvik", b"idiot", b"velmora", b"river"])) > 0
    assert known.tolist() == [True, True, False, False]


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    languages_ = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic").join(languages_, "doc_id")
    rows = toxicity.document_toxicity(spark, folder).filter("held_out").join(labels, "doc_id").collect()
    toxic = [r["predicted"] for r in rows if r["toxic"] == 1]
    clean = [r["predicted"] for r in rows if r["toxic"] == 0]
    assert sum(toxic) >= 0.75 * len(toxic) and sum(clean) <= 0.02 * len(clean)
    for language in {r["lang"] for r in rows}:
        found = [r["predicted"] for r in rows if r["toxic"] == 1 and r["lang"] == language]
        assert sum(found) >= 0.75 * len(found), language
