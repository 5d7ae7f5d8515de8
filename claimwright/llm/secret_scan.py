"""Find secrets in texts with Spark expressions only.

Three patterns find assignments of passwords and tokens, access keys and long
hexadecimal strings.  A battery of randomness tests adds strings that no
pattern names: each candidate's encoding is inferred from its characters, and
a chi-squared test of a uniform alphabet, a runs test and a lag-one serial
correlation ask whether it could be a random key.  Ordinary strings fail at
least one test, or the letter pairs of the corpus's own words explain them, as they
do paths and joined words, which are too short for the tests alone.  Longer strings can be told apart better, so p-values are
ranked within length classes over the whole corpus and the false-discovery
procedure sets, for each class, the value below which a string counts as
ordinary; among the strings set aside, only a small share would be real keys.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwright.llm.common import id_and_text

# kind, pattern, group whose length counts, least length; in the order in which spans of equal start are listed
PATTERNS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
RANDOM = "random"
KINDS = [p[0] for p in PATTERNS] + [RANDOM]
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"  # strings long enough to test
LEAST_BARE = 16  # letters and digits that a candidate needs
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LENGTH_CLASSES = (24, 32, 48, 64)
BINS_PER_E, LEAST_LOG = 20, -600.0  # p-values are counted by their natural logarithm, down to e^-600
NO_BIN = -1_000_000
SYMBOLS = "0" + LOWER  # of words: any digit, and letters in either case
UNSEEN = 0.001  # a pair that no word holds counts as this part of what chance gives it
SPAN = "array<struct<start:int,kind:int,end:int>>"


def pattern_spans(text: Column, kind: int, pattern: str, group: int, least: int) -> Column:
    """Start and end (code points, end exclusive) of the leftmost non-overlapping matches whose group is long enough.

    The text between matches gives their places: splitting at the pattern and
    extracting it walk through the same matches."""
    p = F.lit(pattern)
    matches, between = F.regexp_extract_all(text, p, F.lit(0)), F.split(text, pattern, -1)
    sized = F.regexp_extract_all(text, p, F.lit(group)) if group else matches
    steps = F.arrays_zip(matches.alias("m"), F.slice(between, 1, F.size(matches)).alias("b"), sized.alias("g"))
    none = F.array().cast(SPAN)
    walked = F.aggregate(
        steps, F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda acc, s: F.struct(
            (acc["at"] + F.char_length(s["b"]) + F.char_length(s["m"])).alias("at"),
            F.when(F.char_length(s["g"]) >= least, F.concat(acc["spans"], F.array(F.struct(
                (acc["at"] + F.char_length(s["b"])).alias("start"), F.lit(kind).alias("kind"),
                (acc["at"] + F.char_length(s["b"]) + F.char_length(s["m"])).alias("end")))))
            .otherwise(acc["spans"]).alias("spans")),
        lambda acc: acc["spans"])
    return F.when(text.rlike(pattern), walked).otherwise(none)  # most texts hold no match and need no walk


def _log_normal_tail(z: Column) -> Column:
    """Natural log of the upper tail of the normal distribution.

    A logistic approximation (error below 0.0002) up to 3, and the first terms of the asymptotic series beyond."""
    far = F.greatest(z, F.lit(3.0))
    return F.when(z > 3, -far * far / 2 - F.log(far * 2.5066282746) + F.log(1 - 1 / (far * far) + 3 / F.pow(far, F.lit(4.0)) - 15 / F.pow(far, F.lit(6.0)) + 105 / F.pow(far, F.lit(8.0)))).otherwise(
        -F.log1p(F.exp(F.least(F.lit(700.0), 1.5976 * z + 0.07056 * z * z * z))))


def log_random_p_value(token: Column) -> Column:
    """Natural log of the smallest p-value of the three tests, corrected for their number; null if the encoding has no test.

    The alphabet is hexadecimal, or one letter case or both, with digits if the string has any."""
    bare = F.regexp_replace(token, "[^A-Za-z0-9]", "")
    alphabet = (F.when(bare.rlike("^[0-9a-f]+$"), DIGITS + LOWER[:6]).when(bare.rlike("^[0-9A-F]+$"), DIGITS + UPPER[:6])
                .when(bare.rlike("^[a-z]+$"), LOWER).when(bare.rlike("^[A-Z]+$"), UPPER).when(bare.rlike("^[A-Za-z]+$"), UPPER + LOWER)
                .when(bare.rlike("^[0-9a-z]+$"), DIGITS + LOWER).when(bare.rlike("^[0-9A-Z]+$"), DIGITS + UPPER)
                .otherwise(DIGITS + UPPER + LOWER))
    n, k = F.char_length(bare).cast("double"), F.char_length(alphabet).cast("double")
    # each character's place in the alphabet
    places = F.transform(F.split(bare, ""), lambda c: F.instr(alphabet, c).cast("double") - 1)

    def test(s: Column) -> Column:
        x, size, symbols = s["x"], s["n"], s["k"]
        squares = F.aggregate(F.array_distinct(x), F.lit(0.0), lambda acc, v: acc + F.pow(F.size(F.filter(x, lambda y: y == v)), F.lit(2.0)))
        chi, free = squares * symbols / size - size, symbols - 1
        chi_z = (F.pow(chi / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
        high = F.transform(x, lambda v: v >= symbols / 2)
        ones = F.size(F.filter(high, lambda v: v)).cast("double")
        runs = 1.0 + F.size(F.filter(F.zip_with(high, F.slice(high, 2, F.size(high)), lambda a, b: a != b), lambda v: v))
        expected = 2 * ones * (size - ones) / size + 1
        runs_z = F.abs(runs - expected) / F.sqrt(F.greatest((expected - 1) * (expected - 2) / (size - 1), F.lit(1e-9)))
        mean = (symbols - 1) / 2
        products = F.aggregate(F.zip_with(x, F.slice(x, 2, F.size(x)), lambda a, b: (a - mean) * (b - mean)), F.lit(0.0), lambda acc, v: acc + F.coalesce(v, F.lit(0.0)))
        serial_z = F.abs(products) / F.sqrt(size - 1) / ((symbols * symbols - 1) / 12)
        return F.least(F.lit(0.0), math.log(3) + F.least(_log_normal_tail(chi_z), math.log(2) + _log_normal_tail(runs_z), math.log(2) + _log_normal_tail(serial_z)))

    # one struct, so that the places are computed once
    return F.transform(F.array(F.struct(places.alias("x"), n.alias("n"), k.alias("k"))), test)[0]


def _length_class(length: Column) -> Column:
    out = F.lit(0)
    for i, least in enumerate(LENGTH_CLASSES, 1):
        out = F.when(length >= least, i).otherwise(out)
    return out


def _word_symbols(text: Column) -> Column:
    return F.translate(F.lower(text), DIGITS, "0" * 10)


def pair_scores(texts: DataFrame) -> DataFrame:
    """One row with ``scores``: for every pair of symbols, the natural log of how much likelier the second follows the first in words than by chance.

    Words are runs of fewer than 20 ASCII letters and digits in all texts; a first symbol that none holds scores zero."""
    words = (texts.select(F.explode(F.split(_word_symbols(F.col("text")), "[^0a-z]+")).alias("word"))
             .where(F.length("word").between(2, 19)).groupBy("word").agg(F.count("*").alias("n")))
    pairs = (words.select("n", F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring(F.col("word"), i, F.lit(2)))).alias("pair"))
             .groupBy("pair").agg(F.sum("n").alias("n")))
    after = pairs.withColumn("all", F.sum("n").over(Window.partitionBy(F.substring("pair", 1, 1))))
    first, second = (F.instr(F.lit(SYMBOLS), F.substring("pair", i, 1)) for i in (1, 2))
    by_chance = F.when(second == 1, 10 / 36).otherwise(1 / 36)
    seen = after.select(((first - 1) * len(SYMBOLS) + second - 1).alias("place"), F.greatest(F.col("n") / F.col("all") / by_chance, F.lit(UNSEEN)).alias("ratio"), first.alias("first"))
    by_place = seen.agg(F.map_from_entries(F.collect_list(F.struct("place", "ratio"))).alias("ratios"), F.collect_set("first").alias("known"))
    places = F.sequence(F.lit(0), F.lit(len(SYMBOLS) ** 2 - 1))
    return by_place.select(F.transform(places, lambda i: F.when(
        F.array_contains("known", (i / len(SYMBOLS)).cast("int") + 1), F.log(F.coalesce(F.element_at("ratios", i), F.lit(UNSEEN)))).otherwise(0.0)).alias("scores"))


def _like_words(token: Column, scores: Column) -> Column:
    """Whether letter pairs of words explain a string better than chance; pairs parted by other characters don't count."""
    places = F.transform(F.split(_word_symbols(token), ""), lambda c: F.instr(F.lit(SYMBOLS), c) - 1)

    def total(x: Column) -> Column:
        own = F.zip_with(x, F.slice(x, 2, F.size(x)), lambda a, b: F.when((a >= 0) & (b >= 0), F.get(scores, a * len(SYMBOLS) + b)).otherwise(0.0))
        return F.aggregate(own, F.lit(0.0), lambda acc, v: acc + F.coalesce(v, F.lit(0.0)))

    return F.transform(F.array(places), total)[0] > 0


def _candidates(text: Column, base: Column, scores: Column) -> Column:
    """Spans of the strings to test that no pattern covers and that don't look like words, with p-value bin (the higher, the more random) and length class."""
    def token(s: Column) -> Column:
        return F.substring(text, s["start"] + 1, s["end"] - s["start"])

    spans = F.filter(pattern_spans(text, len(PATTERNS), CANDIDATE, 0, 0),
                     lambda c: ~F.exists(base, lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))
                     & (F.char_length(F.regexp_replace(token(c), "[^A-Za-z0-9]", "")) >= LEAST_BARE) & ~_like_words(token(c), scores))
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), _length_class(s["end"] - s["start"]).alias("length_class"),
        F.ceil(BINS_PER_E * F.greatest(F.lit(LEAST_LOG), log_random_p_value(token(s)))).cast("int").alias("bin")))


def _ordinary_bins(found: DataFrame, rate: float) -> DataFrame:
    """For each length class, the highest p-value bin at which its strings still count as ordinary (Benjamini-Hochberg)."""
    counts = found.select(F.explode("candidates").alias("c")).groupBy("c.length_class", "c.bin").agg(F.count("*").alias("n"))
    by_class = Window.partitionBy("length_class")
    ranked = counts.select("length_class", "bin", F.sum("n").over(by_class.orderBy("bin")).alias("rank"), F.sum("n").over(by_class).alias("total"))
    # a bin's highest p-value stands for all of it
    return (ranked.where(F.exp(F.col("bin") / BINS_PER_E) <= rate * F.col("rank") / F.col("total"))
            .groupBy("length_class").agg(F.max("bin").alias("bin")))


def _with_spans(texts: DataFrame, rate: float) -> DataFrame:
    """Adds ``spans`` to rows whose ``text`` is never null."""
    text = F.col("text")
    found = (texts.withColumn("base", F.concat(*(pattern_spans(text, i, *rest) for i, (_, *rest) in enumerate(PATTERNS))))
             .withColumn("scores", pair_scores(texts).scalar()).withColumn("candidates", _candidates(text, F.col("base"), F.col("scores"))))
    limits = _ordinary_bins(found, rate).agg(F.map_from_entries(F.collect_list(F.struct("length_class", "bin"))).alias("limits"))
    spans = found.withColumn("limits", limits.scalar())
    random = F.transform(
        F.filter("candidates", lambda c: c["bin"] > F.coalesce(F.element_at("limits", c["length_class"]), F.lit(NO_BIN))),
        lambda c: F.struct(c["start"].alias("start"), c["kind"].alias("kind"), c["end"].alias("end")))
    return spans.select(*texts.columns, F.array_sort(F.concat("base", random)).alias("spans"))


def scan_secrets(docs: DataFrame, rate: float = 0.05) -> DataFrame:
    """``doc_id, text, spans`` for every row: each span has ``start``, ``kind`` (place in ``KINDS``) and ``end``.

    Places count code points of the whole text, ends are exclusive, and spans
    are ordered by start, then kind.  A null text counts as empty and has none.
    Strings that a pattern already covers are not listed again as random."""
    return _with_spans(id_and_text(docs), rate)


def mask_secrets(docs: DataFrame, mask: str = "[secret]", rate: float = 0.05) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by the mask; secrets that overlap get one.

    ``n_chars``, where there is such a column, becomes the new length; other
    rows and columns stay as they are, and a null text stays null."""
    found = _with_spans(docs.select(F.struct(*docs.columns).alias("row"), F.coalesce("text", F.lit("")).alias("text")), rate)
    text = F.col("text")

    def step(acc: Column, s: Column) -> Column:
        apart = s["start"] >= acc["at"]
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                        F.when(apart, F.concat(acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mask))).otherwise(acc["out"]).alias("out"))

    masked = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                         lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.char_length(text))))
    new = found.select("row", F.when(F.size("spans") > 0, masked).alias("masked"))
    changed = {"text": F.col("masked")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.char_length("masked").cast(docs.schema["n_chars"].dataType)
    return new.select(*(F.coalesce(changed[c], F.col("row")[c]).alias(c) if c in changed else F.col("row")[c].alias(c) for c in docs.columns))
