"""Field rules against a plain-Python statement of the same rules, on random and edge-case text."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from orderlake.functions.fields import empty_to_null, is_bad_double, parse_double, parse_int, parse_timestamp
from orderlake.functions.text import normalize_text

EDGE = [
    None, "", " ", "0", "-0", "+0", "01001", "1.0", "1.", ".5", "-1.25", "+1.25", "1e5", "NaN", "Infinity",
    "12,50", "1.2.3", "free", "n/a", "-", " 7", "7 ", "2147483647", "2147483648", "-2147483648",
    "-2147483649", "99999999999999999999", "١٢", "2025-02-28 23:59:59", "2025-02-29 12:00:00",
    "2024-02-29 12:00:00", "2025-02-30 12:00:00", "0000-00-00 00:00:00", "2025-12-31 24:00:00",
    "2025-1-05 10:00:00", "31/12/2025 10:15", "2025-06-01T10:00:00", "2025-06-01 10:00:00 ",
    "2025-06-01 10:00", "N/A", "not-a-time", "1999-12-31 23:59:60",
]


def py_int(s):
    if s is None or not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2**31) <= v < 2**31 else None


def py_double(s):
    if s is None or not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", s):
        return None
    return float(s)


def py_ts(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _random_texts(n, seed=3):
    rng = random.Random(seed)
    alphabet = "0123456789-+. ,eE:/aT"
    out = []
    for _ in range(n):
        k = rng.randint(0, 12)
        out.append("".join(rng.choice(alphabet) for _ in range(k)))
        y, mo, d = rng.randint(1, 2100), rng.randint(0, 13), rng.randint(0, 32)
        h, mi, se = rng.randint(0, 25), rng.randint(0, 61), rng.randint(0, 61)
        out.append(f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{se:02d}")
        out.append(str(rng.randint(-(2**33), 2**33)))
        out.append(f"{rng.uniform(-1e6, 1e6):.{rng.randint(0, 4)}f}")
    return out


def test_field_rules_match_plain_python(spark):
    texts = EDGE + _random_texts(400)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(
        "t", parse_int("t").alias("i"), parse_double("t").alias("d"), parse_timestamp("t").alias("ts"),
        empty_to_null("t").alias("s"), is_bad_double("t").alias("bad"),
    ).collect()
    for r in got:
        assert r.i == py_int(r.t), r.t
        assert r.d == py_double(r.t), r.t
        assert r.ts == py_ts(r.t), r.t
        assert r.s == (None if r.t in (None, "") else r.t), r.t
        assert bool(r.bad) == (r.t not in (None, "") and py_double(r.t) is None), r.t


def test_normalize_trims_only_spaces(spark):
    # Made-up city spellings: padding, tabs, no-break spaces and accents.
    rows = [(" alton ",), ("\tcedar\t",), ("\u00a0elm\u00a0",), ("são paulo",), (None,)]
    got = [r.n for r in spark.createDataFrame(rows, "c string").select(normalize_text("c").alias("n")).collect()]
    assert got == ["ALTON", "\tCEDAR\t", "\u00a0ELM\u00a0", "SÃO PAULO", None]
