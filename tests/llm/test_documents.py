"""Document operators against brute force on small tables made up by the tests."""

import math
import os
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import zstandard
from sentencepiece import SentencePieceNormalizer
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Tokenizer

from corpus_pipeline import drop_toxic
from orderlake.llm import near_duplicates as N
from orderlake.llm.components import connected_components
from orderlake.llm.labelled import training_texts
from orderlake.llm.packing import best_two_fit, pack_pieces, token_pieces
from orderlake.llm.passage_quality import quality_model, quality_score
from orderlake.llm.personal_data import KINDS, masked_documents, with_personal_data
from orderlake.llm.piece_spans import SpanEncoder, encode_pieces, piece_digests
from orderlake.llm.quality_rules import quality_verdicts
from orderlake.llm.token_counts import count_in_chunks, token_counts
from orderlake.llm.token_files import DamagedTokenFile, read_ids, read_seek_table, read_token_files, write_token_files
from orderlake.llm.toxicity import toxicity_model, toxicity_score

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

#: Null, empty, blank, repeated, very long and unusual texts; extra columns clash with internal names.
PROSE = " ".join(f"word{k % 997} of the{k % 89}" for k in range(400))
TEXTS = [
    None, "", " \n\t ", "one two", "One TWO", PROSE, PROSE, PROSE.replace("word7 ", "other "), PROSE.upper(),
    "a b c d e f g h " * 30, "x" * 50_000, "line\nline\n\nline two ## |", "É é ß 日本語 🎉. Don't stop's",
    "<|endoftext|> and <|ENDOFTEXT|>", "a\x1cb\x85c d", PROSE * 40,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, i, "x", 0.5) for i, t in enumerate(TEXTS)] + [(None, PROSE, None, None, None), (5, PROSE, 1, "x", 0.1)]
    return spark.createDataFrame(rows, "doc_id long, text string, id long, node string, score double")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(VOCABULARY)


def _linked(rows):
    """Components by brute force over all pairs of documents."""
    sets = defaultdict(list)
    for doc, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        sets[doc].append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    top = {doc: doc for doc in sets}

    def root(doc):
        while top[doc] != doc:
            doc = top[doc]
        return doc

    for a, b in combinations(sets, 2):
        if any(x and y and 100 * len(x & y) >= 75 * len(x | y) for x in sets[a] for y in sets[b]):
            a, b = root(a), root(b)
            top[max(a, b)] = min(a, b)
    return {doc: root(doc) for doc in sets}


def test_near_duplicates_match_brute_force(spark, docs):
    got = N.near_duplicates(docs).collect()
    assert len(got) == docs.count()
    expected = _linked([(r.doc_id, r.text) for r in docs.where("doc_id is not null").collect()])
    assert {r.id: r.component_id for r in got if r.id is not None} == expected
    assert [(r.component_id, r.kept) for r in got if r.id is None] == [(None, True)]
    kept = N.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(set(expected.values()))
    assert N.near_duplicates(docs.limit(0)).count() == 0


def test_texts_that_share_an_id_are_dropped_only_as_near_duplicates(spark):
    other = PROSE[::-1]
    rows = [(3, PROSE), (5, PROSE), (5, other), (7, other), (8, ""), (8, ""), (9, "one"), (9, "two"), (9, "two"), (None, "two")]
    kept = N.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    expected = [(3, PROSE), (5, other), (8, ""), (8, ""), (9, "one"), (9, "two"), (None, "two")]
    assert Counter(map(tuple, kept.collect())) == Counter(expected)


def test_edited_copies_around_the_threshold_match_brute_force(spark, monkeypatch):
    # Copies of one text with more and more words replaced: many pairs lie near 75 %.
    rng = np.random.default_rng(3)
    base = [f"w{k}" for k in range(120)]
    rows = [(0, " ".join(base))]
    for doc in range(1, 160):
        words = list(base)
        for k in rng.choice(120, rng.integers(1, 9), replace=False):
            words[k] = f"e{doc}x{k}"
        rows.append((doc, " ".join(words)))
    monkeypatch.setattr(N, "BLOCK", 16)
    got = N.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.id: r.component_id for r in got.collect()} == _linked(rows)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(8, 60)] + [(3, 3), (None, 4)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long").repartition(7)).collect()}
    assert got == {**{k: 100 for k in range(100, 161)}, **{k: 7 for k in range(7, 60)}}


def test_quality_counts_match_brute_force(docs):
    texts = [r.text or "" for r in docs.collect()]
    expected = Counter()
    for text in texts:
        words = WORD.findall(text)
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        covered = {k + j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
        expected[len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed] += 1
    got = quality_verdicts(docs).collect()
    assert Counter(tuple(r)[1:7] for r in got) == expected
    assert all(not r.kept for r in got if r.base_failed)


def test_personal_data_matches_plain_patterns(spark):
    # Numbers and addresses are made up for the test.
    rng = np.random.default_rng(5)
    parts = ["a", "@", ".", "1", "4111111111111111", "+", "-", " ", "(", "_", "b.c", "25", "é", "+1 555 123 4567", "10.0.0.1"]
    texts = ["".join(rng.choice(parts, rng.integers(60))) for _ in range(1500)]
    texts += [None, "", "x" * 100_000, "1 " * 20_000, "a." * 20_000 + "@", "a@" + "b." * 9_000 + "c", "🎉 4111 1111 1111 1111", "300.1.1.1 0255.0.0.1"]
    digits = lambda m: re.sub("[^0-9]", "", m)
    luhn = lambda d: sum(int(c) * (1 + i % 2) - 9 * (int(c) * (1 + i % 2) > 9) for i, c in enumerate(reversed(d))) % 10 == 0
    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    for row in with_personal_data(df, "found").collect():
        expected = [(k, m.start(), m.end()) for k, (p, ok) in plain.items() for m in re.finditer(p, row.text or "") if ok(m.group())]
        assert [(s.kind, s.start, s.end) for s in row.found if s.kind in plain] == expected
    assert list(KINDS)[:4] == list(plain)


def test_masking_replaces_spans_and_updates_the_length(spark):
    # Account and person numbers are made up for the test.
    rows = [(1, "é mail a@b.co, IBAN GB82 WEST 1234 5698 7654 32.", 1), (2, "ssn 078-05-1120", 2), (3, "078-05-1120", 3), (4, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    got = {r.doc_id: (r.text, r.n_chars) for r in masked_documents(df, length_col="n_chars").collect()}
    assert got == {1: ("é mail [EMAIL], IBAN [IBAN].", 28), 2: ("ssn [SSN]", 9), 3: ("078-05-1120", 3), 4: (None, None)}


def test_texts_full_of_personal_data_are_masked_in_one_pass(spark):
    # Addresses are made up for the test. Time that grew with their square would take half an hour.
    words = [w for i in range(50_000) for w in (f"é{i % 7}🎉" * (i % 3), f"user{i}@mail.example.com", f"10.0.{i % 256}.1")]
    df = spark.createDataFrame([(" ".join(words),)], "text string")
    text, found = with_personal_data(df, "found").first()
    at = Counter((s.kind, text[s.start : s.end]) for s in found)
    assert at == Counter(("email" if "@" in w else "ip", w) for w in words if "." in w)
    labels = ["[EMAIL]" if "@" in w else "[IP]" if "." in w else w for w in words]
    assert masked_documents(df).first().text == " ".join(labels)


def test_account_numbers_end_where_their_country_says(spark):
    # Account and tax numbers are made up for the test or published as examples.
    ibans = [
        "DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "FR1420041010050500013M02606",
        "NO93 8601 1117 947", "DK50 0040 0440 1162 43", "MT84MALT011000012345MTLCAST001S",
    ]
    after = ["", ".", " Bitte", " BIC: COBADEFFXXX", " BIC COBADEFFXXX", " 100 EUR", " 7", " A", " DE89370400440532013000"]
    rows = [(f"{before}{iban}{rest}", before, iban, rest) for iban in ibans for rest in after for before in ("", "DK12345678 IBAN ")]
    for row in with_personal_data(spark.createDataFrame(rows, "text string, before string, iban string, rest string"), "found").collect():
        start = len(row.before)
        expected = [(start, start + len(row.iban))] + [(len(row.text) - 22, len(row.text))] * row.rest.startswith(" DE")
        assert [(s.start, s.end) for s in row.found if s.kind == "iban"] == expected, row.text
    wrong = ["DE89370400440532013001 Bitte", "DE89370400440532013000Bitte", "DE8937040044053201300 0X", "xDE89370400440532013000"]
    found = with_personal_data(spark.createDataFrame([(t,) for t in wrong], "text string"), "found")
    assert not [r.text for r in found.collect() if any(s.kind == "iban" for s in r.found)]


def test_token_files_round_trip(spark, docs, library, tmp_path):
    write_token_files(docs, str(tmp_path / "ids"), VOCABULARY, 1)
    got = sorted(read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    assert [r.id for r in got] == sorted((r.doc_id for r in docs.collect()), key=lambda i: (i is not None, i))
    texts = {r.doc_id: r.text for r in docs.collect()}
    at = 0
    for row in got:
        ids = library.encode(texts[row.id] or "", add_special_tokens=False).ids + [1]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (at, len(ids), ids)
        at += len(ids)
    assert {r.id for r in read_token_files(spark, str(tmp_path / "ids"), [3, 9, 1000]).collect()} == {3, 9}
    # Files count by their number: the part after 99999 has one digit more and still comes last.
    (tmp_path / "many").mkdir()
    parts = [p.read_bytes() for p in sorted((tmp_path / "ids").glob("part-*"))]
    for number, content in enumerate(parts, 100_000 - len(parts) // 2):
        (tmp_path / "many" / f"part-{number:05d}-x.txt").write_bytes(content)
    again = read_token_files(spark, str(tmp_path / "many")).collect()
    assert {(r.id, r.start, bytes(r.ids)) for r in again} == {(r.id, r.start, bytes(r.ids)) for r in got}
    content = max((p.read_bytes() for p in (tmp_path / "ids").glob("part-*")), key=len)
    entries, frames, id_bytes = read_seek_table(content)
    whole = zstandard.ZstdDecompressor().stream_reader(content, read_across_frames=True).read()
    assert len(whole) == entries["tokens"].sum() * id_bytes
    wrong = entries[0].copy()
    wrong["crc"] ^= 1
    with pytest.raises(DamagedTokenFile):
        read_ids(content, wrong, int(frames[0]), id_bytes)
    with pytest.raises(DamagedTokenFile):
        read_seek_table(content[:-3])


def test_token_counts_and_chunk_splicing(docs, library):
    expected = Counter(len(library.encode(r.text or "", add_special_tokens=False).ids) for r in docs.collect())
    assert Counter(r.n_tokens for r in token_counts(docs, VOCABULARY).collect()) == expected
    rng = np.random.default_rng(1)
    parts = ["a", "bc", " ", "\n", "'s", "12", "é", "é", "<|endoftext|>", "!!", "日", "xyzzy" * 30]
    for text in ["".join(rng.choice(parts, 1500)) for _ in range(30)] + ["x" * 3000, "a b " * 900 + "y" * 2000 + " z" * 900]:
        assert count_in_chunks(text, library, chunk=400, overlap=110) == len(library.encode(text, add_special_tokens=False).ids)


def test_packing_places_every_token_once(docs, library):
    placed = pack_pieces(token_pieces(docs, VOCABULARY, 1, capacity=512, with_ids=True), capacity=512).collect()
    sequences = defaultdict(list)
    for r in placed:
        assert r.length * 4 == len(r.ids) and zlib.crc32(r.ids) == r.ids_crc32
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 512
    total = sum(len(library.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs.collect())
    assert sum(r.length for r in placed) == total
    assert pack_pieces(token_pieces(docs.limit(0), VOCABULARY, 1)).count() == 0


def test_two_pieces_replace_the_smallest_when_they_fit_better():
    assert best_two_fit([6, 3, 2, 2], 10) == [[6, 2, 2], [3]]
    lengths = np.random.default_rng(2).integers(1, 1000, 3000)
    packed = best_two_fit(lengths, 1000)
    assert Counter(n for s in packed for n in s) == Counter(lengths.tolist()) and max(map(sum, packed)) <= 1000
    assert len(packed) <= 1.01 * math.ceil(lengths.sum() / 1000) + 1


def test_piece_spans_cover_the_text(docs):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    texts = {(r.doc_id): (r.text or "") for r in docs.collect()}
    for r in encode_pieces(docs, PIECES).collect():
        text = texts[r.id].encode()
        assert r.ids == model.encode(texts[r.id]) + [model.eos_id()]
        assert b"".join(text[a:b] for a, b in zip(r.begins, r.ends)) == text
    assert all(r.n_covered == len(texts[r.id].encode()) for r in piece_digests(docs, PIECES).collect())


@pytest.mark.parametrize("trim", [True, False])
@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
def test_spans_through_a_character_map(rule, trim):
    """The given vocabulary behind a character map of the library; texts mix mapped and plain characters."""
    compiled = ModelProto.FromString(SentencePieceNormalizer(rule_name=rule).serialized_model_proto())
    with open(PIECES, "rb") as file:
        model = ModelProto.FromString(file.read())
    model.normalizer_spec.precompiled_charsmap = compiled.normalizer_spec.precompiled_charsmap
    model.normalizer_spec.remove_extra_whitespaces = trim
    encoder = SpanEncoder(model.SerializeToString())
    rng = np.random.default_rng(3)
    parts = ["a", "B", "ß", "é", "e\u0301", "ﬁ", "①", "㍿", "Ａ", "ｶﾞ", "가", "\u1100\u1161", "\u3000", " ", "  ", "\t", "\n", "\u200b", "\xa0", "…", "🎉", "\x01"]
    texts = ["", " ", "\u3000", *("".join(rng.choice(parts, rng.integers(1, 25))) for _ in range(2000))]
    for text in texts:
        assert encoder.normalise(text.encode())[0].decode() == encoder.library.normalize(text), repr(text)
        ids, begins, ends = encoder.encode(text)
        assert ids == encoder.library.encode(text, add_eos=True)
        assert (begins <= ends).all() and (np.diff(begins) >= 0).all() and ends[-1] <= len(text.encode())
    # One character of the text becomes several, and several become one.
    normalised, origin = encoder.normalise("x㍿ e\u0301".encode())
    assert normalised.decode() == "▁x株式会社▁é"
    assert origin.tolist() == [0] * 4 + [1] * 12 + [4] * 3 + [5] * 2 + [8]


def test_classifiers_on_held_out_documents(spark):
    # Made-up prose; insults mark toxic texts and repeated symbols mark poor ones.
    rng = np.random.default_rng(9)
    vocabulary, insults = [f"w{k}" for k in range(500)], ["blockhead", "nitwit", "dunce"]
    rows, labels = [], []
    for doc in range(900):
        words = list(rng.choice(vocabulary, rng.integers(30, 300)))
        toxic, poor = doc % 4 == 0, doc % 5 == 0
        if toxic:
            words[3], words[20] = rng.choice(insults, 2)
        if poor:
            words[10:25] = ["##**"] * 15
        rows.append((doc, " ".join(words)))
        labels.append((doc, int(not poor), int(toxic)))
    rows += [(1000, None), (1001, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    table = spark.createDataFrame([*labels, (5000, 1, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    sample = lambda label: training_texts(docs, table, label, folds=5, fold=0)
    truth = {d: {"quality": q, "toxic": t} for d, q, t in labels}
    for label, score in (("toxic", toxicity_score(toxicity_model(sample("toxic")))), ("quality", quality_score(quality_model(sample("quality"))))):
        got = {r.doc_id: r.score for r in docs.select("doc_id", score(docs.text).alias("score")).collect()}
        held = [d for d in truth if zlib.crc32(str(d).encode()) % 5 == 0]
        right = sum((got[d] >= 0.5) == truth[d][label] for d in held)
        assert right >= 0.95 * len(held)
        assert got[1000] == got[1001] and 0 <= got[1000] <= 1
    assert training_texts(docs, table, "toxic", folds=5, fold=0, max_per_class=10).count() == 20
    untrained = toxicity_score(toxicity_model(training_texts(docs, table.limit(0), "toxic", folds=5, fold=0)))
    assert docs.select(untrained(docs.text).alias("score")).distinct().collect() == [(0.5,)]


def test_no_document_is_dropped_as_toxic_without_labels(spark, docs, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert drop_toxic(spark, docs, str(tmp_path)).count() == docs.count()
