"""Find credentials in texts: known forms by pattern, others by tests of randomness.

Known forms are assignments to password-like names, cloud access keys and long
hexadecimal strings. Other keys have no form but look random. Each unbroken
string of letters and digits that is long enough is a candidate. Its encoding
(hexadecimal, base 32, base 62 or base 64) is the smallest alphabet that fits, and
three tests ask whether its characters could be drawn at random from it:

* chi-squared: are all characters of the alphabet equally likely?
* runs: do characters of the lower and upper half of the alphabet alternate as
  often as they should?
* serial correlation: does a character depend on the one before it?

The three p-values are combined by Fisher's method. A small one shows structure:
a name, a path, a serial number. Over a large corpus some random strings would
look structured by chance, so the rejections are held to a false discovery rate
(Benjamini and Hochberg) among candidates of the same encoding and similar
length, as longer strings show structure more clearly. Candidates that are not
rejected are reported.

All work is done by Spark SQL functions. The p-values are counted in classes, so
only a small table of counts is needed to find the rates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardvault.session import scratch_dir

# Pattern, the group whose length counts, and its least length. A shorter match still uses up its text.
KNOWN = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
RANDOM = "random"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}={0,2}"
# From the smallest alphabet to the largest.
ALPHABETS = {
    "hex": "0123456789abcdef",
    "base32": "234567ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base62": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": "+-/0123456789=ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz",
}
FALSE_DISCOVERIES = 0.05
SPAN = "struct<start: int, end: int, kind: string>"
CANDIDATES = "struct<start: int, end: int, family: string, p_class: int>"
_BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _places(text: str, pattern: str, found: Column) -> Column:
    """Start and end, in characters, of each of the non-overlapping matches ``found``.

    The text between matches and the matches themselves add up to the places.
    Sums are taken by blocks, so a text with very many matches doesn't take time
    in the square of their number.
    """
    steps = F.zip_with(F.split(text, F.lit(pattern), F.lit(-1)), found, lambda gap, match: F.struct(
        F.length(gap).alias("gap"), F.coalesce(F.length(match), F.lit(0)).alias("size")))

    def total(parts: Column) -> Column:
        return F.aggregate(parts, F.lit(0), lambda sum_, part: sum_ + part.gap + part.size)

    def place(steps: Column, blocks: Column, i: Column) -> Column:
        block = F.floor(i / _BLOCK).cast("int")
        before = (F.aggregate(F.slice(blocks, F.lit(1), block), F.lit(0), lambda a, b: a + b)
                  + total(F.slice(steps, block * _BLOCK + 1, i % _BLOCK)))
        return let(before + F.get(steps, i).gap, lambda start: F.struct(start.alias("start"), (start + F.get(steps, i).size).alias("end")))

    def places(steps: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / _BLOCK).cast("int"))
        return let(F.transform(numbers, lambda b: total(F.slice(steps, b * _BLOCK + 1, F.lit(_BLOCK)))), lambda blocks: F.transform(
            F.sequence(F.lit(0), F.size(steps) - 2), lambda i: place(steps, blocks, i)))

    return let(steps, places)


def matches(text: str, pattern: str, group: int = 0) -> Column:
    """``start``, ``end`` and the text ``value`` of one group of every match; null without matches."""
    whole, part = (F.regexp_extract_all(text, F.lit(pattern), F.lit(i)) for i in (0, group))
    return let(whole, lambda found: F.when(F.size(found) > 0, F.zip_with(_places(text, pattern, found), part, lambda place, value: F.struct(
        place.start.alias("start"), place.end.alias("end"), value.alias("value")))))


def known_secrets(text: str, kind: str) -> Column:
    """The spans of one known form."""
    pattern, group, least = KNOWN[kind]
    spans = F.filter(matches(text, pattern, group), lambda s: F.length(s.value) >= least)
    return F.coalesce(F.transform(spans, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), F.lit(kind).alias("kind"))),
                      F.array().cast(f"array<{SPAN}>"))


def _tail(z: Column) -> Column:
    """The chance of a normal value above ``z``, by a rational approximation."""
    def above(size: Column) -> Column:
        terms = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)
        return let(1 / (1 + 0.3275911 * size / 2 ** 0.5), lambda t: F.exp(-size * size / 2) / 2 * sum(
            (c * F.pow(t, F.lit(i + 1)) for i, c in enumerate(terms)), F.lit(0.0)))

    return let(z, lambda z: F.greatest(F.when(z >= 0, above(z)).otherwise(1 - above(-z)), F.lit(1e-30)))


def _uniformity(v: Column, n: Column, m: Column) -> Column:
    """The p-value of equal shares of all ``m`` characters (Wilson and Hilferty's form of chi-squared)."""
    squares = F.aggregate(F.array_distinct(v), F.lit(0.0), lambda sum_, c: sum_ + F.pow(F.size(F.filter(v, lambda x: x == c)), F.lit(2)))
    spread = 2 / (9 * (m - 1))
    return _tail((F.pow(F.greatest(squares * m / n - n, F.lit(0.0)) / (m - 1), F.lit(1 / 3)) - 1 + spread) / F.sqrt(spread))


def _runs(v: Column, n: Column, m: Column) -> Column:
    """The p-value of the number of runs in the lower and upper half of the alphabet."""
    def compare(upper: Column) -> Column:
        high = F.size(F.filter(upper, lambda x: x)).cast("double")
        turns = F.size(F.filter(F.zip_with(F.slice(upper, F.lit(1), F.size(upper) - 1), F.slice(upper, F.lit(2), F.size(upper)), lambda a, b: a != b), lambda x: x))
        return let(2 * high * (n - high), lambda pairs: F.when(pairs <= n, F.lit(1e-30)).otherwise(
            2 * _tail(F.abs(turns - pairs / n) / F.sqrt(pairs * (pairs - n) / (n * n * (n - 1))))))

    return let(F.transform(v, lambda x: x * 2 > m + 1), compare)


def _correlation(v: Column, n: Column) -> Column:
    """The p-value of no correlation between neighbouring characters."""
    def compare(d: Column) -> Column:
        def add(values: Column) -> Column:
            return F.aggregate(values, F.lit(0.0), lambda sum_, x: sum_ + x)

        products = F.zip_with(F.slice(d, F.lit(1), F.size(d) - 1), F.slice(d, F.lit(2), F.size(d)), lambda a, b: a * b)
        return let(add(F.transform(d, lambda x: x * x)), lambda all_: F.when(all_ == 0, F.lit(1e-30)).otherwise(
            2 * _tail(F.abs(add(products)) / all_ * F.sqrt(n))))

    return let(F.aggregate(v, F.lit(0.0), lambda sum_, x: sum_ + x) / n, lambda mean: compare(F.transform(v, lambda x: x - mean)))


def randomness(value: Column) -> Column:
    """The combined p-value of the tests; small if the string has structure."""
    def combine(v: Column, n: Column, m: Column) -> Column:
        half = -(F.log(_uniformity(v, n, m)) + F.log(F.least(_runs(v, n, m), F.lit(1.0))) + F.log(F.least(_correlation(v, n), F.lit(1.0))))
        return let(half, lambda h: F.exp(-h) * (1 + h + h * h / 2))

    letters = F.coalesce(*(F.when(F.translate(value, text, "") == "", F.lit(text)) for text in ALPHABETS.values()))
    return let(letters, lambda letters: let(
        F.transform(F.filter(F.split(value, F.lit("")), lambda c: c != ""), lambda c: F.position(c, letters).cast("double")),
        lambda v: combine(v, F.size(v).cast("double"), F.length(letters).cast("double"))))


def random_candidates(text: str) -> Column:
    """All candidates with both letters and digits: place, group of encoding and length, and class of p-value.

    The class is the tenth of a decade that holds the p-value.
    """
    mixed = F.filter(matches(text, CANDIDATE), lambda s: s.value.rlike("[0-9]") & s.value.rlike("[A-Za-z]"))

    def encoding(value: Column) -> Column:
        return F.coalesce(*(F.when(F.translate(value, letters, "") == "", F.lit(name)) for name, letters in ALPHABETS.items()))

    return F.coalesce(F.transform(mixed, lambda s: F.struct(
        s.start.alias("start"), s.end.alias("end"),
        F.concat(encoding(s.value), F.lit(":"), F.floor(F.log2(F.length(s.value))).cast("string")).alias("family"),
        F.floor(-10 * F.log10(F.greatest(randomness(s.value), F.lit(1e-30)))).cast("int").alias("p_class"))),
        F.array().cast(f"array<{CANDIDATES}>"))


def rejection_limits(candidates: DataFrame, rate: float) -> dict[str, int]:
    """For each family the least class of p-values that shows structure at the given false discovery rate.

    ``candidates`` has ``family`` and ``p_class``. A family has at most some hundred
    classes, so the counts are a small table.
    """
    counts = candidates.groupBy("family", "p_class").agg(F.count("*").alias("n"))
    family = Window.partitionBy("family")
    smaller = F.sum("n").over(family.orderBy(F.desc("p_class")))
    # The largest p-value of a class stands for all of it.
    passed = F.pow(F.lit(10.0), -F.col("p_class") / 10) <= rate * smaller / F.sum("n").over(family)
    rows = counts.withColumn("passed", passed).filter("passed").groupBy("family").agg(F.min("p_class").alias("limit")).collect()
    return {row.family: row.limit for row in rows}


def find_secrets(documents: DataFrame, *, text: str = "text", into: str = "secrets", rate: float = FALSE_DISCOVERIES,
                 keep: Sequence[str] | None = None) -> DataFrame:
    """Every document with the spans of its secrets, in the array column ``into``.

    A span has ``start`` and ``end`` (exclusive) in characters and its ``kind``:
    ``assign``, ``access``, ``hex`` or ``random``. Spans come in order of start, then
    kind in that order; those of known forms may overlap, random ones overlap
    none of them. Null and empty texts have none. Repeated rows are searched
    each; a column called ``into`` is replaced.
    """
    spark, folder = documents.sparkSession, scratch_dir(documents.sparkSession, "secrets")
    kept = [name for name in (keep or documents.columns) if name != into]
    known = F.concat(*(known_secrets(text, kind) for kind in KNOWN))
    # Stored, so the texts are searched once for both the rates and the result.
    documents.select(*kept, F.struct(known.alias("known"), random_candidates(text).alias("random")).alias(into)).write.parquet(folder)
    found = spark.read.parquet(folder)
    limits = rejection_limits(found.select(F.explode(f"{into}.random").alias("c")).select("c.family", "c.p_class"), rate)
    limit = F.create_map(*(F.lit(x) for pair in limits.items() for x in pair)) if limits else F.lit(None).cast("map<string,int>")

    def all_spans(secrets: Column) -> Column:
        added = F.filter(secrets.random, lambda c: (c.p_class < F.coalesce(F.element_at(limit, c.family), F.lit(1000))) & ~F.exists(
            secrets.known, lambda s: (s.start < c.end) & (c.start < s.end)))
        spans = F.concat(secrets.known, F.transform(added, lambda c: F.struct(c.start.alias("start"), c.end.alias("end"), F.lit(RANDOM).alias("kind"))))
        # Sorted as (start, number of the kind), then given back in the plain form.
        ranks = F.transform(spans, lambda s: F.struct(s.start.alias("start"), F.array_position(F.lit([*KNOWN, RANDOM]), s.kind).alias("rank"), s.alias("span")))
        return F.transform(F.array_sort(ranks), lambda r: r.span)

    return found.withColumn(into, all_spans(F.col(into)))


def redact(text: str, spans: str) -> Column:
    """The text with ``<secret>`` in place of each span; overlapping spans become one."""
    def cut(state: Column, span: Column) -> Column:
        fresh = span.start >= state.at
        return F.struct(
            F.when(fresh, F.concat(state.parts, F.array(F.substring(text, state.at + 1, span.start - state.at)))).otherwise(state.parts).alias("parts"),
            F.greatest(state.at, span.end).alias("at"))

    begin = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).alias("at"))
    return F.when(F.size(spans) > 0, F.aggregate(spans, begin, cut, lambda state: F.concat(
        F.array_join(state.parts, "<secret>"), F.lit("<secret>"), F.substring(text, state.at + 1, F.length(text))))).otherwise(F.col(text))


def secrets_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document: secrets of each known form, a digest of their places, and the places of all secrets."""
    found = find_secrets(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"), keep=["doc_id"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, KNOWN), F.sha2(listed(F.filter("secrets", lambda s: s.kind != RANDOM)).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))
