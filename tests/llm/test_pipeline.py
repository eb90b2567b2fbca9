"""The whole pipeline, from raw documents to packed sequences, on a corpus made up for the test."""

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run


def test_clean_documents_reach_the_sequences_once_and_masked(spark, tmp_path):
    # Insults mark toxic texts and repeated symbols mark poor ones; the address belongs to nobody.
    rng = np.random.default_rng(4)
    vocabulary, insults = [f"w{k}" for k in range(500)], ["blockhead", "nitwit", "dunce"]
    texts, labels = {}, []
    for doc in range(800):
        words = list(rng.choice(vocabulary, rng.integers(40, 300)))
        toxic, poor = doc % 4 == 0, doc % 5 == 0
        if toxic:
            words[3], words[20] = rng.choice(insults, 2)
        if poor:
            words[10:25] = ["##**"] * 15
        texts[doc] = " ".join(words)
        labels.append((doc, int(not poor), int(toxic)))
    clean = {doc for doc, good, toxic in labels if good and not toxic}
    texts[1] += " write to jo.doe@example.org today"
    texts |= {1000 + k: texts[2] for k in range(30)} | {1100: texts[3] + " and more", 1200: texts[7] * 40}
    rows = [(doc, text, "en", "web", len(text)) for doc, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    pieces = run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in pieces}
    assert len(STAGES) == 5
    assert len(kept & clean) >= 0.97 * len(clean)
    assert len(kept & (set(range(800)) - clean)) <= 0.03 * (800 - len(clean))
    assert len(kept & {2, *range(1000, 1030)}) == 1 and len(kept & {3, 1100}) == 1

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids, places = defaultdict(list), defaultdict(list)
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids[r.doc_id])
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        places[r.sequence_id].append((r.offset, r.length))
    for doc in kept - {1}:
        assert ids[doc] == [*library.encode(texts[doc], add_special_tokens=False).ids, 1]
    masked = texts[1].replace("jo.doe@example.org", "[EMAIL]")
    assert ids[1] == [*library.encode(masked, add_special_tokens=False).ids, 1]
    for sequence in places.values():
        ends = [0, *np.cumsum([length for _, length in sorted(sequence)])]
        assert [offset for offset, _ in sorted(sequence)] == ends[:-1] and ends[-1] <= 4096
