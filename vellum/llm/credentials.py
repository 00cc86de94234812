"""Secrets in text: known shapes, and tokens that pass for random.

Known shapes are assignments to password-like names, access keys and long
hexadecimal strings. Any other long token with a digit is read in the smallest
encoding that fits it and put to three tests of randomness. Their combined
p-value is high for random tokens and near 0 for words, paths and numbering.
Where to cut is decided per length, since short tokens tell less: the cut keeps
the estimated share of non-random tokens among those reported below a limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.llm.storage import stored
from vellum.sources.tables import read_table

#: Pattern of each known shape, the group whose length counts, and its least length.
SHAPES = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"(?<![0-9a-f])[0-9a-f]++", 0, 32),
}
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"

#: Encodings from narrow to wide, as pattern and alphabet.
ENCODINGS = {
    "hex": ("^[0-9a-f]+$", "0123456789abcdef"),
    "upper-case hex": ("^[0-9A-F]+$", "0123456789ABCDEF"),
    "base32": ("^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    "base36": ("^[a-z0-9]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    "upper-case base36": ("^[A-Z0-9]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "base64": ("^.+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
}
BINS = 5

#: Keys written in groups, whose dashes don't belong to the encoding.
GROUPED = "^(?:[0-9a-f]{4,}-)+[0-9a-f]{4,}$|^(?:[0-9A-Z]{4,}-)+[0-9A-Z]{4,}$"

#: Largest estimated share of non-random tokens among those reported, and the p-value steps to choose from.
FALSE_SHARE = 0.05
STEPS = 100


def spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Matches as (start, end, kind, value) in code points, for values of at least ``least`` characters."""
    whole, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    values = whole if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    matches = F.arrays_zip(gaps.alias("gap"), whole.alias("whole"), values.alias("value"))
    row = "struct<start:int,end:int,kind:string,value:string>"
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{row}>").alias("found"))

    def step(state: Column, match: Column) -> Column:
        start = state["at"] + F.char_length(match["gap"])
        end = start + F.coalesce(F.char_length(match["whole"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), match["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(F.char_length(match["value"]) >= least,
                                                F.array_append(state["found"], span.cast(row)))
                        .otherwise(state["found"]).alias("found"))

    return F.when(text.rlike(pattern if least < 20 else _at_least(pattern, least)),
                  F.aggregate(matches, empty, step)["found"]).otherwise(F.array().cast(f"array<{row}>"))


def _at_least(pattern: str, least: int) -> str:
    """The pattern for one run of characters, found only where it is long enough."""
    return pattern.replace("++", f"{{{least},}}")


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def _two_sided(z: Column) -> Column:
    """Chance of a normal value at least this far from 0, to within 2.5e-5 (Abramowitz and Stegun 7.1.25)."""
    x = F.abs(z) / 2**0.5
    t = 1 / (1 + 0.47047 * x)
    return F.exp(-x * x) * t * (0.3480242 + t * (-0.0958798 + t * 0.7478556))


def _upper_chi2(x: Column, half_freedom: int) -> Column:
    """Chance of a chi-squared value above x; exact for an even number of degrees of freedom."""
    term, total = F.lit(1.0), F.lit(1.0)
    for k in range(1, half_freedom):
        term = term * x / 2 / k
        total = total + term
    return F.exp(-x / 2) * total


def randomness(token: Column) -> Column:
    """Combined p-value of three tests that a token's characters are drawn evenly and independently."""
    bare = F.when(token.rlike(GROUPED), F.translate(token, "-", "")).otherwise(
        F.translate(F.rtrim(token, F.lit("=")), "-_", "+/"))
    return _let(bare, _battery)


def _battery(plain: Column) -> Column:
    def tested(alphabet: str) -> Column:
        size, n = len(alphabet), F.char_length(plain)
        ranks = F.transform(F.split(plain, ""), lambda c: F.instr(F.lit(alphabet), c) - 1)
        middle = (size - 1) / 2
        variance = (size * size - 1) / 12

        def battery(r: Column) -> Column:
            edges = [-(-b * size // BINS) for b in range(BINS + 1)]
            held = lambda low, high: F.size(F.filter(r, lambda x: (x >= low) & (x < high)))
            even = sum(((held(low, high) - n * (high - low) / size) ** 2 / (n * (high - low) / size)
                        for low, high in zip(edges, edges[1:])), F.lit(0.0))
            later = F.slice(r, F.lit(2), F.size(r))
            changes = _total(F.zip_with(r, later, lambda a, b: F.when(
                b.isNotNull() & ((a > middle) != (b > middle)), 1.0).otherwise(0.0)))
            products = _total(F.zip_with(r, later, lambda a, b: F.coalesce((a - middle) * (b - middle), F.lit(0.0))))
            runs = (changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
            serial = products / variance / F.sqrt(n - 1)
            chances = [_upper_chi2(even, (BINS - 1) // 2), _two_sided(runs), _two_sided(serial)]
            return _upper_chi2(sum((-2 * F.ln(F.greatest(p, F.lit(1e-300))) for p in chances), F.lit(0.0)), 3)

        return _let(ranks, battery)

    found = F.lit(0.0)
    for pattern, alphabet in reversed(ENCODINGS.values()):
        found = F.when(plain.rlike(pattern), tested(alphabet)).otherwise(found)
    return F.when(plain.rlike("[0-9]") & (F.char_length(plain) > 2), found).otherwise(F.lit(0.0))


def length_class(length: Column) -> Column:
    return F.least(F.floor(F.log2(length)), F.lit(10)).cast("int")


def cuts(tokens: DataFrame) -> dict[int, float]:
    """The lowest p-value to report for each length class, from (``length``, ``p``) of all tokens.

    Random tokens spread evenly over p, so those in its upper half tell how
    many there are in all. What exceeds their number above a cut isn't random,
    but for the standard error of that estimate, which matters only for few tokens.
    """
    counts = (tokens.groupBy(length_class(F.col("length")).alias("length"),
                             F.least(F.floor(F.col("p") * STEPS), F.lit(STEPS - 1)).cast("int").alias("step"))
              .count().collect())  # at most 11 classes of 100 steps
    found = {}
    for length in {row["length"] for row in counts}:
        steps = {row["step"]: row["count"] for row in counts if row["length"] == length}
        random = 2 * sum(n for step, n in steps.items() if step >= STEPS // 2)
        for step in range(1, STEPS // 2 + 1):
            above = sum(n for k, n in steps.items() if k >= step)
            if above - random * (1 - step / STEPS) - random**0.5 <= FALSE_SHARE * above:
                break
        found[length] = step / STEPS
    return found


def scanned(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, counts of each known shape, ``base_sha256`` and ``spans``.

    ``spans`` lists kind:start:end of everything found, by start; tokens that
    pass for random have kind ``random`` and never overlap a known shape.
    ``base_sha256`` is the digest of the same list without them. A null text is
    an empty one. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    known = F.concat(*[spans(text, kind, *shape) for kind, shape in SHAPES.items()])
    free = lambda token: ~F.exists("known", lambda k: (k["start"] < token["end"]) & (token["start"] < k["end"]))
    scored = lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), randomness(t["value"]).alias("p"))
    found = stored(docs.select("doc_id", known.alias("known"), spans(text, "random", TOKEN, 0, 20).alias("tokens"))
                   .select("doc_id", F.transform("known", lambda k: k.dropFields("value")).alias("known"),
                           F.transform(F.filter("tokens", free), scored).alias("tokens")), "secrets")
    tokens = found.select(F.explode("tokens").alias("t")).select((F.col("t.end") - F.col("t.start")).alias("length"), "t.p")
    return _listed(found, cuts(tokens))


def _listed(found: DataFrame, limits: dict[int, float]) -> DataFrame:
    def random(token: Column) -> Column:
        limit = F.lit(2.0)
        for length, cut in limits.items():
            limit = F.when(length_class(token["end"] - token["start"]) == length, cut).otherwise(limit)
        return token["p"] >= limit

    order = F.array(*map(F.lit, [*SHAPES, "random"]))
    ordered = lambda rows: F.sort_array(F.transform(rows, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("place"), s["end"].alias("end"),
        s["kind"].alias("kind"))))
    listed = lambda rows: F.array_join(F.transform(ordered(rows), lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])), ",")
    extra = F.transform(F.filter("tokens", random), lambda t: F.struct(
        t["start"].alias("start"), t["end"].alias("end"), F.lit("random").alias("kind")))
    number = lambda kind: F.size(F.filter("known", lambda k: k["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, SHAPES), F.sha2(listed(F.col("known")), 256).alias("base_sha256"),
                        listed(F.concat("known", extra)).alias("spans"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets found in every document."""
    return scanned(read_table(spark, root, "documents"))
