import random
import re
from collections import defaultdict

import pytest

import corpus_pipeline
from sensorscope.llm import fingerprints, line_dedup, near_duplicates
from sensorscope.llm.components import connected_components
from sensorscope.llm.texts import documents

LOWER = {k: k + 32 for k in range(65, 91)}


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[k: k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def _roots(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("block", [2, 400])
def test_components_equal_all_pairs_comparison(make, odd_texts, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    draw = random.Random(3)
    texts = list(odd_texts)
    for base in odd_texts[10:14]:  # chains of copies that drift away from their origin
        words = base.split()
        for _ in range(12):
            words[draw.randrange(len(words))] = f"new{draw.randrange(99)}"
            texts.append(" ".join(words).upper())
    sets = {k: _shingles(t) for k, t in enumerate(texts, 1)}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    root = _roots(sets, links)
    rows = near_duplicates.near_duplicates(documents(make(texts))).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == {
        k: (len(sets[k]), root[k], root[k] == k) for k in sets
    }


def test_near_duplicates_of_nothing(make):
    assert near_duplicates.near_duplicates(documents(make([]))).count() == 0


def test_connected_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r["node"]: r["component"] for r in found} == {**{k: 1 for k in range(1, 41)}, **{k: 100 for k in range(100, 160)}}


def test_repeated_lines_stay_in_their_last_document_only(make, odd_texts):
    shared, short = "A line that very many documents hold ", "too short"
    texts = [*odd_texts, *[f"{shared}\nown {k}\n{shared.lower()}\n{short}\n" for k in range(5)], f"\t{shared}"]
    rows = line_dedup.drop_repeated_lines(documents(make(texts))).collect()
    key = lambda line: line.strip(" \t\n\v\f\r").translate(LOWER)
    holders = defaultdict(set)
    for k, text in enumerate(texts, 1):
        for line in (text or "").split("\n"):
            holders[key(line)].add(k)
    assert len(rows) == len(texts)
    for r in rows:
        lines = (texts[r["doc_id"] - 1] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == r["doc_id"]]
        assert (r["n_lines"], r["n_dropped"], r["kept_text"]) == (len(lines), len(lines) - len(kept), "\n".join(kept))
    assert line_dedup.drop_repeated_lines(documents(make([]))).count() == 0


def test_fingerprints_agree_for_equal_texts_and_partly_for_edited_ones(make, odd_texts):
    rows = fingerprints.fingerprint_stability(documents(make(odd_texts))).collect()
    own = {r["doc_id"]: r for r in rows}
    assert len(own) == len(odd_texts)
    for k, text in enumerate(odd_texts, 1):
        assert own[k]["n_chars"] == len(text or "")
        assert 0 <= own[k]["near_edited"] <= 1 and 0 <= own[k]["near_next"] <= 1
        assert all(own[k]["fingerprint"] == own[j]["fingerprint"] for j, t in enumerate(odd_texts, 1) if (t or "") == (text or ""))
    prose = [r for k, r in own.items() if len(odd_texts[k - 1] or "") > 200]
    assert sum(r["near_edited"] for r in prose) > 3 * sum(r["near_next"] for r in prose)
    assert fingerprints.fingerprint_stability(documents(make([]))).count() == 0


def test_documents_without_words_stay_when_shared_lines_go(spark, make):
    shared = "a made-up license line that every one of these documents repeats in full"
    texts = [None, "", " \n\t ", *[shared] * 40, f"{shared}\nown words"]
    docs = make(texts)
    rows = corpus_pipeline.drop_shared_lines(spark, docs, "").collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(1, len(texts) + 1))
    assert sum(r["text"] == "" for r in rows) > 30
