"""Cleaning, masks and row filters on hand-derived cases."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from narrata.functions import text as tx

# (input, after cleaning, after cleaning and mask removal)
CLEANING_CASES = [
    ("  Late FEE!  ", "late fee", "late fee"),
    ("a [note] b [x] c", "a  b  c", "a  b  c"),
    ("a [x [y] z] b", "a  z b", "a  z b"),
    ("a [x\ny] b", "a x\ny b", "a x\ny b"),
    ("a [x\ry] b", "a x\ry b", "a x\ry b"),
    ("Paid XXXX dollars", "paid xxxx dollars", "paiddollars"),
    ("on XX/XX/XXXX I paid", "on xxxxxxxx i paid", "oni paid"),
    ("on XX/XX/2019 I paid", "on  i paid", "on  i paid"),
    ("XXXXX", "xxxxx", "x"),
    ("fee {$35.00} on 2nd card", "fee  on  card", "fee  on  card"),
    ("Don't re-open my_café", "dont reopen my_caf", "dont reopen my_caf"),
    ("123 !!!", "", ""),
    ("\t", "\t", "\t"),
    ("a\u000bb", "a\u000bb", "a\u000bb"),
    (None, None, None),
]


def test_clean_and_unmask(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CLEANING_CASES)], "i int, t string")
    out = df.select("i", tx.clean_text(F.col("t")).alias("c"), tx.prepare_text(F.col("t")).alias("m"))
    got = {r["i"]: (r["c"], r["m"]) for r in out.collect()}
    for i, (_, cleaned, unmasked) in enumerate(CLEANING_CASES):
        assert got[i] == (cleaned, unmasked), CLEANING_CASES[i]


@pytest.mark.parametrize(
    "text,glued,spaced",
    [
        ("paid xxxx dollars", "paiddollars", "paid dollars"),
        ("xxxxx", "x", " x"),
        ("on xxxxxxxx i", "oni", "on i"),
        ("no masks here", "no masks here", "no masks here"),
    ],
)
def test_mask_modes(spark, text, glued, spaced):
    df = spark.createDataFrame([(text,)], "t string")
    r = df.select(tx.strip_masks(F.col("t"), "").alias("g"), tx.strip_masks(F.col("t"), " ").alias("s")).first()
    assert (r["g"], r["s"]) == (glued, spaced)


def test_unicode_cleaning_keeps_letters(spark):
    # Accented, full-width and emoji characters; made up for the test.
    df = spark.createDataFrame([("Café ＡＢＣ 😀 naïve x2y",)], "t string")
    r = df.select(tx.prepare_text(F.col("t"), unicode=True).alias("u"), tx.prepare_text(F.col("t")).alias("a")).first()
    assert r["u"] == "café ａｂｃ  naïve"
    assert r["a"] == "caf   nave"


def test_unicode_equals_ascii_on_ascii_text(spark):
    texts = [c[0] for c in CLEANING_CASES if c[0] is not None and c[0].isascii()]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(tx.prepare_text(F.col("t")).alias("a"), tx.prepare_text(F.col("t"), unicode=True).alias("u")).collect()
    assert all(r["a"] == r["u"] for r in rows)


def test_whole_batches_are_cleaned_as_by_patterns(spark):
    # Made-up junk of brackets, masks, digits, white space and characters that Unicode treats in special ways.
    parts = ["x", "xxxx", "xxxxx", "X", "a", "_", "23", " ", "  ", "\t", "\n", "\r", "\x0b", "[", "]", "\u0085", "\u2028"]
    parts += ["\u2029", "é", "İ", "\u212a", "😀", ".", "/", "\0", "\xa0", "Σ"]
    chosen = random.Random(1)
    texts = ["".join(chosen.choices(parts, k=chosen.randrange(40))) for _ in range(5_000)] + [None, ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    prepared = tx.prepare_text(F.col("t"))
    both = df.select("t", prepared.alias("m"), tx.strip_masks(tx.clean_text(F.col("t"))).alias("p"))
    assert "regexp_replace" not in df.select(prepared)._jdf.queryExecution().toString()
    assert both.where("NOT m <=> p").collect() == [] and both.count() == len(texts)


def test_blank_and_visible_filters(spark):
    values = [None, "", "   ", "\t", " a ", "　"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    kept = [r["t"] for r in df.where(~tx.is_blank(F.col("t"))).collect()]
    assert kept == ["\t", " a ", "　"]
    visible = [r["t"] for r in df.where(tx.has_visible_char(F.col("t"))).collect()]
    assert visible == [" a "]


def test_category_skips_nulls(spark):
    df = spark.createDataFrame([("a", None), ("a", ""), (None, None)], "p string, s string")
    got = [r[0] for r in df.select(tx.category_of(F.col("p"), F.col("s"))).collect()]
    assert got == ["a", "a+", ""]


def test_mask_count_and_truncation(spark):
    df = spark.createDataFrame([("XXXXXXXX xx/xx/xxxx", "é" * 600)], "t string, long string")
    r = df.select(tx.count_masks(F.col("t")).alias("n"), F.char_length(tx.truncate_chars(F.col("long"))).alias("c")).first()
    assert (r["n"], r["c"]) == (3, 512)


def test_patterns_stay_linear_on_long_runs(spark):
    import time

    # A made-up junk narrative: long runs without spaces, spaces without masks.
    junk = "a" * 60000 + " " * 30000 + "[" * 2000 + "b1" * 5000 + " xxxx xxxx  xxxxxxxx q"
    df = spark.createDataFrame([(junk,)], "t string")
    t = time.time()
    out = df.select(tx.prepare_text(F.col("t")).alias("m"), tx.prepare_text(F.col("t"), unicode=True).alias("u")).first()
    assert time.time() - t < 30
    assert out["m"].endswith("aq") and out["m"] == out["u"]


def test_consecutive_masks_with_space_between(spark):
    df = spark.createDataFrame([("a xxxx xxxx b",), ("xxxx xxxx",), ("pxxxx q",)], "t string")
    got = [r[0] for r in df.select(tx.strip_masks(F.col("t"), " ")).collect()]
    assert got == ["a  b", "  ", "p q"]
