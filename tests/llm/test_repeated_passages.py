"""Repeated passages against a plain count of every passage of texts made up by the tests."""

from collections import Counter

import numpy as np
import pytest

from orderlake.llm import repeated_passages as R


def plain(texts, span):
    """Removed spans and kept bytes of each text."""
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[k : k + span] for t in texts for k in range(len(t) - span + 1))
    result = []
    for text in texts:
        gone = np.zeros(len(text) + 2, bool)
        for k in range(len(text) - span + 1):
            if seen[text[k : k + span]] > 1:
                gone[k + 1 : k + 1 + span] = True
        edges = np.flatnonzero(gone[1:] != gone[:-1])
        kept = np.frombuffer(text, np.uint8)[~gone[1:-1]].tobytes()
        result.append((len(text), [tuple(map(int, e)) for e in edges.reshape(-1, 2)], kept))
    return result


def made_up(rng):
    words = [f"w{k}" for k in range(3000)] + ["é", "日本語"]
    prose = lambda n: " ".join(rng.choice(words, n))
    shared, edited = prose(160), prose(300)
    texts = [None, "", "short", shared, f"{prose(30)} {shared} {prose(9)}", f"{shared}{shared[:500]}", "x" * 5000, "x" * 401, "ab" * 450, "-" * 400]
    texts += [f"{prose(k % 7)} {shared[k:]} {prose(k % 5)}" for k in range(40)]
    for k in range(30):
        copy = edited.split(" ")
        copy[int(rng.integers(300))] = f"edit{k}"
        texts.append(" ".join(copy))
    texts += [texts[-1], f"{prose(3000)} {edited} {prose(2000)}", *(prose(100) for _ in range(20))]
    period = prose(50)
    return [*texts, f"{period} {period} {period[:200]}", "\0" * 900 + "y"]


def test_transforms_of_shards_merge_into_one_order():
    rng = np.random.default_rng(1)
    strings = [bytes(rng.choice([97, 98], rng.integers(24, 60))) for _ in range(80)] + [b"a" * 50]
    for shard_bytes in (64, 700, 1 << 20):
        seen = Counter(s[k : k + 12] for s in strings for k in range(len(s) - 11))
        got = R.repeated_starts(strings, 12, 4, shard_bytes)
        assert [g.tolist() for g in got] == [[k for k in range(len(s) - 11) if seen[s[k : k + 12]] > 1] for s in strings]


@pytest.mark.parametrize("group_bytes", [R.GROUP_BYTES, 12_000])
def test_removed_passages_match_a_plain_count(spark, monkeypatch, group_bytes):
    monkeypatch.setattr(R, "GROUP_BYTES", group_bytes)  # small groups make some names too common for one
    monkeypatch.setattr(R, "_STRETCH", 1 << 13)
    texts = made_up(np.random.default_rng(2))
    ids = [None, *range(len(texts) - 3), 7, 7]  # odd rows: a null id and repeated ids
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in zip(ids, texts)], "doc_id long, text string, mark int, name string")
    got = R.without_repeated_passages(docs.repartition(5)).collect()
    expected = plain(texts, R.SPAN)
    as_rows = Counter((i, n, tuple(spans), kept) for i, (n, spans, kept) in zip(ids, expected))
    assert Counter((r.id, r.n_bytes, tuple(map(tuple, r.removed)), bytes(r.kept)) for r in got) == as_rows
    assert sum(len(spans) for _, spans, _ in expected) > 80


def test_no_documents_and_no_repeats(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert [tuple(r) for r in R.without_repeated_passages(docs).collect()] == [(1, 5, [], b"a b c")]
    assert R.without_repeated_passages(docs.limit(0)).count() == 0
