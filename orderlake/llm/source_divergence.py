"""How far the sources of a corpus differ in their use of words, by language.

Each source's share of every common term is compared with that of the other sources and
of the whole language. Pairs of sources are compared through a frequent-pattern tree: the
nonzero counts of a term, in the order of their sources, are a path, and terms that begin
alike share its nodes. A node adds its correction to each of its ancestors once, times
the number of terms that pass through it. What terms missing from a source contribute
depends on one source's count alone and needs no pairs.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.stored import stored
from orderlake.llm.words import text_slices, utf8

MIN_DOCS = 10
TOP_TERMS = 10
#: Shares are whole numbers of this size, so that all arithmetic is exact.
SCALE = 1_000_000_000
#: Entries a task counts before it passes them on.
_COUNTED = 200_000

#: A-Z become a-z; all other ASCII characters but a-z separate terms.
_FOLDED = bytes(b + 32 if chr(b).isupper() else b if chr(b).islower() else 32 for b in range(128)) + bytes(range(128, 256))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term, and documents with it, by language and source."""
    occurrences, documents = defaultdict(Counter), defaultdict(Counter)

    def counted() -> pa.RecordBatch:
        rows = [(*group, term, n, documents[group][term]) for group, terms in occurrences.items() for term, n in terms.items()]
        occurrences.clear()
        documents.clear()
        types = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]
        columns = list(zip(*rows)) or [[]] * 5
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["lang", "source", "term", "n", "docs"])

    for batch in batches:
        groups = zip(batch["lang"].to_pylist(), batch["source"].to_pylist())
        for part in text_slices(batch["text"]):
            data, offsets = utf8(part)
            data = data.tobytes().translate(_FOLDED)
            for a, b in zip(offsets.tolist(), offsets[1:].tolist()):
                group, terms = next(groups), data[a:b].split()
                occurrences[group].update(terms)
                documents[group].update(set(terms))
            if sum(map(len, occurrences.values())) > _COUNTED:
                yield counted()
    yield counted()


def term_counts(docs: DataFrame, *, lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each term and the documents that have it."""
    text = lambda c, name: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
    partial = docs.select(text(lang_col, "lang"), text(source_col, "source"), text(text_col, "text")).mapInArrow(
        _count, "lang string, source string, term string, n long, docs long"
    )
    return partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(count: str, total: str) -> Column:
    """The scaled share of a count, with two added to every term's count."""
    return F.expr(f"1 + cast({SCALE} as decimal(20, 0)) * ({count} + 2) div greatest({total} + 2 * terms, 1)")


def _distance(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) div ({p} + {q}))"


def distance(p: int, q: int) -> int:
    return (p - q) ** 2 // (p + q)


def pair_corrections(rows: Iterator[tuple[str, int, list[tuple[str, int, int]]]]) -> Iterator[dict[tuple[str, str, str], int]]:
    """Sums by language and pair of sources of what both sources' counts add together.

    ``rows`` are (language, number of terms, path), sorted; a path lists source, share and
    the share of a missing term. As the rows are sorted, only the branch from the root to
    the present node is held. Sums are passed on whenever they grow numerous.
    """
    sums: dict[tuple[str, str, str], int] = defaultdict(int)
    branch: list[tuple[str, int, int]] = []
    terms: list[int] = []
    of_branch = None

    def close(depth: int) -> None:
        while len(branch) > depth:
            source, p, missing_p = branch.pop()
            n = terms.pop()
            if terms:
                terms[-1] += n
            for other, q, missing_q in branch:
                both = distance(p, q) - distance(p, missing_q) - distance(missing_p, q) + distance(missing_p, missing_q)
                sums[of_branch, other, source] += n * both

    for lang, n, path in rows:
        shared = 0
        if lang == of_branch:
            while shared < min(len(path), len(branch)) and path[shared] == branch[shared]:
                shared += 1
        close(shared)
        of_branch = lang
        branch += path[shared:]
        terms += [0] * (len(path) - shared)
        terms[-1] += n
        if len(sums) > _COUNTED:
            yield dict(sums)
            sums.clear()
    close(0)
    yield dict(sums)


def _tree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for batch in batches:
            for lang, n, path in zip(*(batch[c].to_pylist() for c in ("lang", "n", "path"))):
                yield lang, n, [(node["source"], node["p"], node["missing"]) for node in path]

    for sums in pair_corrections(rows()):
        columns = [*zip(*sums)] or [[]] * 3
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(c, pa.string()) for c in columns), pa.array(sums.values(), pa.int64())], ["lang", "source", "item", "value"]
        )


def source_divergence(
    docs: DataFrame, *, min_docs: int = MIN_DOCS, top: int = TOP_TERMS,
    lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source differs from others of its language.

    Part ``pair`` has a row for every other source of the language; ``value`` adds up the
    distances of the two sources' shares over all terms in at least ``min_docs`` of the
    language's documents. Part ``term`` has the ``top`` terms that a source uses more than
    its language does. Ranks start at 1 for the largest value, equal values in the order of
    their items. Null texts, languages and sources count as empty. A language without
    common terms has pairs of value 0. An empty table gives no rows.
    """
    counts = term_counts(docs, lang_col=lang_col, source_col=source_col, text_col=text_col)
    terms = counts.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("in_lang"), F.collect_list(F.struct("source", "n")).alias("counts")
    )
    common = terms.where(F.col("docs") >= min_docs).select("lang", "term", "in_lang", F.posexplode("counts").alias("place", "count"))
    common = stored(common.select("lang", "term", "in_lang", "place", "count.source", "count.n"), "terms")

    text = lambda c, name: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
    sources = docs.select(text(lang_col, "lang"), text(source_col, "source")).distinct()
    of_source = common.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    of_lang = common.groupBy("lang").agg(F.count_if(F.col("place") == 0).alias("terms"), F.sum("n").alias("lang_total"))
    groups = sources.join(of_source, ["lang", "source"], "left").join(of_lang, "lang", "left").fillna(0)
    groups = stored(groups.withColumn("missing", _share("0", "total")), "sources")

    shares = common.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "missing", _share("n", "total").alias("p"), _share("in_lang", "lang_total").alias("q")
    )
    shares = stored(shares, "shares")

    a, b = groups.alias("a"), groups.select("lang", F.col("source").alias("item"), F.col("missing").alias("q")).alias("b")
    pairs = a.join(b, (F.col("a.lang") == F.col("b.lang")) & (F.col("source") != F.col("item")))
    pairs = pairs.select("a.lang", "source", "item", F.expr(f"terms * {_distance('missing', 'q')}").alias("value"))
    # Terms of one source count once per distinct share; the other source is taken not to have them.
    levels = shares.groupBy("lang", "source", "missing", "p").agg(F.count("*").alias("n")).alias("a")
    single = levels.join(b, (F.col("a.lang") == F.col("b.lang")) & (F.col("source") != F.col("item")))
    single = single.select("a.lang", "source", "item", F.expr(f"n * ({_distance('p', 'q')} - {_distance('missing', 'q')})").alias("value"))
    paths = shares.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("source", "p", "missing"))).alias("path"))
    paths = paths.groupBy("lang", "path").agg(F.count("*").alias("n"))
    # Paths that begin alike meet in one tree; as paths are distinct, few share their first nodes.
    both = paths.repartition("lang", F.slice("path", 1, 3)).sortWithinPartitions("lang", "path").mapInArrow(
        _tree, "lang string, source string, item string, value long"
    )
    swapped = lambda df: df.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    pairs = pairs.unionAll(single).unionAll(swapped(single)).unionAll(both).unionAll(swapped(both))
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    typical = shares.where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr(_distance("p", "q")).alias("value")
    )
    return pairs.unionAll(typical.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
