"""Secret scans: known credential shapes plus high-entropy strings, as spans of each text."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txfeatures.jobs.common import raw_table
from txfeatures.llm.expressions import bind

ASSIGNMENT = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"(AKIA[A-Z0-9]+)"
HEX_RUN = r"([0-9a-f]+)"

#: (kind, pattern, group whose length decides, least length), in the order in which ties are listed.
SHAPES = (
    ("assign", ASSIGNMENT, 2, 6),
    ("access", ACCESS_KEY, 1, 20),
    ("hex", HEX_RUN, 1, 24),
)

#: A text without a match of this has no span of that kind and skips the costly search.
QUICK_TESTS = {"assign": ASSIGNMENT, "access": "AKIA[A-Z0-9]{16}", "hex": "[0-9a-f]{24}"}

#: Strings that may be secrets by their randomness: unbroken runs with a digit and a letter.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])((?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,})"
WINDOW = 20

#: Least window entropy in bits for each character class; the first class that a string fits counts.
ENTROPY_CLASSES = (
    ("^[0-9a-fA-F]+$", 3.0),
    ("^[a-z0-9]+$|^[A-Z0-9]+$", 3.6),
    ("^[A-Za-z0-9+/_=-]+$", 3.8),
)

#: Harmless strings: UUIDs, sample credentials of manuals, dates and word slugs joined by dashes.
ALLOWED = (
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"(?i)example|sample|placeholder|xxxx|0123456789|abcdefgh",
    r"^([A-Za-z]+|[0-9]{1,8})([-_/=+]+([A-Za-z]+|[0-9]{1,8}))+$",
)

SPAN = "array<struct<start:int,rank:int,kind:string,end:int>>"


def matches(text: Column, pattern: str, group: int, least: int, kind: str, rank: int) -> Column:
    """Spans of the pattern's matches, left to right, whose ``group`` has ``least`` characters or more.

    Splitting by the pattern gives the text between matches; with the matches' own
    lengths that fixes every position, counted in code points.
    """
    def spans(x: Column) -> Column:
        state = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found"))

        def step(acc: Column, i: Column) -> Column:
            start = acc["at"] + F.length(F.get(x["gaps"], i))
            end = start + F.length(F.get(x["hits"], i))
            span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"))
            keep = F.length(F.get(x["values"], i)) >= least
            return F.struct(end.alias("at"), F.when(keep, F.concat(acc["found"], F.array(span).cast(SPAN)))
                            .otherwise(acc["found"]).alias("found"))

        order = F.when(F.size(x["hits"]) > 0, F.sequence(F.lit(0), F.size(x["hits"]) - 1)).otherwise(F.array().cast("array<int>"))
        return F.aggregate(order, state, step, lambda acc: acc["found"])

    pieces = F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), 0).alias("hits"),
                      F.regexp_extract_all(text, F.lit(pattern), group).alias("values"))
    return bind(pieces, spans)


def peak_entropy(value: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy (bits) of any ``window`` consecutive characters of an ASCII string.

    Moving the window by one character changes two counts, so the sum of c * log2(c) is
    updated by two table look-ups instead of being computed anew.
    """
    weigh = [0.0] + [c * math.log2(c) for c in range(1, window + 2)]
    table = F.array(*[F.lit(w) for w in weigh])

    def slide(codes: Column) -> Column:
        state = F.struct(F.array_repeat(F.lit(0), 128).alias("n"), F.lit(0.0).alias("s"), F.lit(1e9).alias("least"))

        def step(acc: Column, i: Column) -> Column:
            new, old = F.get(codes, i), F.coalesce(F.get(codes, i - window), F.lit(-1))

            def moved(n: Column) -> Column:
                gain = F.get(table, F.get(n, new) + 1) - F.get(table, F.get(n, new))
                # The window holds one character too many until the old one leaves.
                left = F.get(n, old) + (old == new).cast("int")
                loss = F.when(old >= 0, F.get(table, left) - F.get(table, left - 1)).otherwise(F.lit(0.0))
                s = acc["s"] + gain - loss
                counts = F.transform(n, lambda c, k: c + (k == new).cast("int") - (k == old).cast("int"))
                return F.struct(counts.alias("n"), s.alias("s"),
                                F.when(i >= window - 1, F.least(acc["least"], s)).otherwise(acc["least"]).alias("least"))

            return bind(acc["n"], moved)

        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), state, step,
                           lambda acc: F.lit(math.log2(window)) - acc["least"] / window)

    return bind(F.transform(F.split(value, "", -1), lambda c: F.ascii(c)), slide)


def entropy_spans(text: Column, known: Column, rank: int) -> Column:
    """Spans of random-looking strings that no known span overlaps and no allow-list entry covers."""
    found = matches(text, CANDIDATE, 1, WINDOW, "entropy", rank)

    def suspicious(s: Column) -> Column:
        def judge(value: Column) -> Column:
            allowed = F.lit(False)
            for pattern in ALLOWED:
                allowed = allowed | value.rlike(pattern)
            least = F.lit(99.0)
            for pattern, bits in reversed(ENTROPY_CLASSES):
                least = F.when(value.rlike(pattern), F.lit(bits)).otherwise(least)
            return F.when(allowed, F.lit(False)).otherwise(peak_entropy(value) >= least)

        overlaps = F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
        return F.when(overlaps, F.lit(False)).otherwise(bind(F.substring(text, s["start"] + 1, s["end"] - s["start"]), judge))

    return F.filter(found, suspicious)


def secret_spans(text: Column) -> Column:
    """``struct(base, all)``: spans of known shapes, and these with the random-looking strings.

    Spans are ordered by start, then kind; ends are exclusive. A null text has none.
    """
    none = F.array().cast(SPAN)

    def scan(body: Column) -> Column:
        kinds = [F.when(body.rlike(QUICK_TESTS[kind]), matches(body, pattern, group, least, kind, rank)).otherwise(none)
                 for rank, (kind, pattern, group, least) in enumerate(SHAPES)]
        more = lambda known: F.when(body.rlike(CANDIDATE), entropy_spans(body, known, len(SHAPES))).otherwise(none)
        return bind(F.sort_array(F.concat(*kinds)), lambda base: F.struct(
            base.alias("base"), F.sort_array(F.concat(base, more(base))).alias("all")))

    return bind(F.coalesce(text, F.lit("")), scan)


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redacted(text: Column, spans: Column, mark: str = "[REDACTED]") -> Column:
    """``text`` with every stretch covered by ``spans`` replaced by one ``mark``."""
    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(acc: Column, s: Column) -> Column:
        gap = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        grown = F.when(s["start"] >= acc["at"], F.concat(acc["out"], gap, F.lit(mark))).otherwise(acc["out"])
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), grown.alias("out"))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, state, step, lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text)))))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``base`` and ``all`` spans (see :func:`secret_spans`).

    Null and empty texts have no spans; repeated rows give repeated results; other columns are
    ignored, whatever their names; an empty table gives an empty result.
    """
    found = docs.select(F.col(id_col), secret_spans(F.col(text_col)).alias("found"))
    return found.select(id_col, F.col("found.base").alias("base"), F.col("found.all").alias("all"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    found = scan_secrets(raw_table(spark, base_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind, *_ in SHAPES],
                        F.sha2(joined_spans(F.col("base")), 256).alias("base_sha256"), joined_spans(F.col("all")).alias("spans"))
