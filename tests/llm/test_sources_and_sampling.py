"""Source divergence and target sampling against plain Python over all rows."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import pytest

from orderlake.llm.source_divergence import source_divergence
from orderlake.llm.target_sampling import resample

lower = lambda text: re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


@pytest.fixture(scope="module")
def docs(spark):
    # Made-up texts: null, empty, repeated, very long and without words; extra columns clash with internal names.
    words = ["The", "cat", "dog7", "É", "naïve", "don't", "a", "日本", "x" * 90, "ß"]
    rows = []
    for k in range(160):
        text = " ".join(words[(k * j + j // 3) % len(words)] + "-" * (j % 2) for j in range(k % 37))
        rows.append((k, text, ["en", "de", None][k % 3], ["web", "books", "wiki", None, ""][k * k % 5], k, "x"))
    rows += [(200, None, "en", "only null", 1, "x"), (201, "", "fr", "a", 1, "x"), (202, "rare", "fr", "b", 1, "x"), (203, "cat " * 30_000, "en", "web", 1, "x")]
    rows += [(204, "!!! 12 ...", "en", "signs", 1, "x"), (205, rows[50][1], "de", "web", 1, "x"), (205, rows[50][1], "de", "web", 1, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n long, term string").repartition(5)


def divergence(rows, min_docs):
    """Every share and distance, over dense counts."""
    occurrences, documents, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for r in rows:
        lang, source = r.lang or "", r.source or ""
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(r.text))
        groups[lang].add(source)
        occurrences[lang, source].update(found)
        documents[lang].update(set(found))
    result = set()
    for lang, sources in groups.items():
        terms = sorted(t for t, n in documents[lang].items() if n >= min_docs)
        whole = sum((occurrences[lang, s] for s in sources), Counter())

        def shares(counts):
            total = sum(counts[t] for t in terms)
            return [1 + 10**9 * (counts[t] + 2) // (total + 2 * len(terms)) for t in terms]

        f = lambda p, q: (p - q) ** 2 // (p + q)
        of = {s: shares(occurrences[lang, s]) for s in sources}
        for s in sources:
            pairs = [(o, sum(map(f, of[s], of[o]))) for o in sources if o != s]
            used = [(t, f(p, q)) for t, p, q in zip(terms, of[s], shares(whole)) if occurrences[lang, s][t] and p > q]
            for part, items, top in (("pair", pairs, None), ("term", used, 10)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:top]
                result |= {(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)}
    return result


@pytest.mark.parametrize("min_docs", [1, 10])
def test_source_divergence_matches_dense_counts(docs, min_docs):
    got = source_divergence(docs, min_docs=min_docs).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == divergence(docs.collect(), min_docs)


def test_source_divergence_of_no_documents(docs):
    assert source_divergence(docs.limit(0)).count() == 0


def sampled(rows, target, max_words, buckets, percent):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        runs = [" ".join(words[k : k + n]) for n in range(1, max_words + 1) for k in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]

    s, t = (Counter(b for text in texts for b in features(text)[1]) for texts in ([r.text for r in rows], target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    scored = []
    for r in rows:
        n_words, found = features(r.text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{r.doc_id}".encode()).hexdigest()[:8], 16)
        scored.append((r.doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words))
    able = sorted((x for x in scored if x[4] >= 20), key=lambda x: (-x[3], x[0]))
    drawn = able[: percent * len(able) // 100]
    ranked = [(*x[:4], rank) for rank, x in enumerate(drawn, 1)]
    left = Counter(x[:4] for x in scored) - Counter(x[:4] for x in drawn)
    return Counter(ranked) + Counter({(*x, None): n for x, n in left.items()})


@pytest.mark.parametrize(("max_words", "percent"), [(1, 10), (1, 100), (3, 10)])
def test_resampling_matches_plain_counts(spark, docs, max_words, percent):
    target = ["The cat, a dog7.", None, "", "naïve cat don't stop " * 9]
    texts = spark.createDataFrame([(t, 1) for t in target], "text string, doc_id int")
    got = resample(docs, texts, max_words=max_words, percent=percent).collect()
    assert Counter(map(tuple, got)) == sampled(docs.collect(), target, max_words, 10_000, percent)


def test_resampling_of_empty_tables(docs):
    assert resample(docs.limit(0), docs).count() == 0
    assert resample(docs, docs.limit(0)).count() == docs.count()
