"""Finding secrets in text with regular expressions and windowed entropy."""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Pattern:
    """A kind of secret: its expression, and the fewest characters of the group that counts."""

    kind: str
    regex: str
    group: int
    least: int


# Credentials assigned to a name, cloud access keys, and long hexadecimal strings.
PATTERNS = (
    Pattern(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Pattern("access", r"AKIA[A-Z0-9]+", 0, 20),
    Pattern("hex", r"[0-9a-f]+", 0, 24),
)


@dataclass(frozen=True)
class EntropyClass:
    """A character class whose strings are secrets when some window is close to random."""

    kind: str
    alphabet: str
    window: int
    bits: float


# Random strings reach about 3.2 bits (16 symbols) and 4.1 bits (64 symbols) in 20 characters.
ENTROPY_CLASSES = (
    EntropyClass("entropy_hex", string.digits + "ABCDEF", 20, 2.9),
    EntropyClass("entropy_base64", string.ascii_letters + string.digits + "+/_-", 20, 3.8),
)

# Strings that look random but aren't secrets: words and paths without digits,
# numbers, dates and UUIDs, and words that end in a number.
ALLOWED = (r"[A-Za-z+/_-]+", r"[0-9+/_-]+", r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}", r"[A-Za-z+/_-]+[0-9]{1,4}")

SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"


def _matches(text: Column, regex: str) -> Column:
    """All leftmost non-overlapping matches: array of (string, start).

    Splitting by the same expression gives what lies between the matches, so
    adding up lengths gives each start, in code points.
    """
    found = F.regexp_extract_all(text, F.lit(regex), F.lit(0))
    pairs = F.arrays_zip(F.split(text, regex, -1).alias("gap"), found.alias("hit"))
    start = F.struct(F.lit(0).alias("at"), F.lit(None).cast("array<struct<hit:string,start:int>>").alias("out"))

    def step(acc, x):
        begin = acc["at"] + F.length(x["gap"])
        one = F.array(F.struct(x["hit"].alias("hit"), begin.alias("start")))
        return F.struct(
            (begin + F.coalesce(F.length(x["hit"]), F.lit(0))).alias("at"),
            F.when(x["hit"].isNull(), acc["out"]).otherwise(F.concat(F.coalesce(acc["out"], F.slice(one, 1, 0)), one)).alias("out"),
        )

    none = F.lit(None).cast("array<struct<hit:string,start:int>>")
    return F.when(text.rlike(regex), F.aggregate(pairs, start, step, lambda acc: acc["out"])).otherwise(none)


def _spans(matches: Column, kind: str, rank: int, keep) -> Column:
    spans = F.transform(
        F.filter(matches, lambda m: keep(m["hit"])),
        lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"),
            (m["start"] + F.length(m["hit"])).alias("end"), F.lit(kind).alias("kind"),
        ),
    )
    return F.coalesce(spans, F.array().cast(SPAN))


def largest_entropy(value: Column, alphabet: str, window: int) -> Column:
    """Largest Shannon entropy in bits of any ``window`` successive characters; 0 for shorter strings.

    The window's character counts are kept from step to step: one character
    enters, one leaves, and only their terms of the sum n log2(n) change.
    """

    def code(at):
        return F.instr(F.lit(alphabet), F.substr(value, at, F.lit(1)))

    def term(n):
        return F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(0.0)

    def step(acc, i):
        with_new = F.struct(
            code(i).alias("new"), F.when(i > window, code(i - window)).otherwise(-1).alias("old"), acc.alias("acc")
        )

        def changed(x):
            counts = F.transform(
                x["acc"]["counts"],
                lambda n, k: n + (k == x["new"]).cast("int") - (k == x["old"]).cast("int"),
            )
            came, left = F.get(x["acc"]["counts"], x["new"]), F.get(x["acc"]["counts"], x["old"])
            gained = F.when(x["new"] == x["old"], 0.0).otherwise(
                term(came + 1) - term(came) + F.when(x["old"] >= 0, term(left - 1) - term(left)).otherwise(0.0)
            )
            total = x["acc"]["total"] + gained
            bits = F.when(i >= window, F.log2(F.lit(float(window))) - total / window).otherwise(0.0)
            return F.struct(counts.alias("counts"), total.alias("total"), F.greatest(x["acc"]["most"], bits).alias("most"))

        return F.element_at(F.transform(F.array(with_new), changed), 1)

    start = F.struct(
        F.array_repeat(F.lit(0), len(alphabet) + 1).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("most")
    )
    enough = F.length(value) >= window
    return F.when(
        enough, F.aggregate(F.sequence(F.lit(1), F.length(value)), start, step, lambda acc: acc["most"])
    ).otherwise(0.0)


def find_secrets(
    docs: DataFrame,
    text: str = "text",
    patterns: tuple[Pattern, ...] = PATTERNS,
    classes: tuple[EntropyClass, ...] = ENTROPY_CLASSES,
    allowed: tuple[str, ...] = ALLOWED,
    into: str = "secrets",
) -> DataFrame:
    """Add the column ``into``: all secrets of each text as an array of (start, rank, end, kind).

    Positions count code points from 0, the end is exclusive, and the array is
    ordered by start, then by kind as listed.  Matches of ``patterns`` always stay.
    Other strings over a class's alphabet are added when a window of them is close
    to random, unless they match an ``allowed`` expression as a whole or overlap a
    pattern's match.  A null or empty text has no secrets.  The input's columns are
    kept, but for one named ``into``, which is replaced.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    base = []
    for rank, p in enumerate(patterns):

        def long_enough(hit, p=p):
            return F.length(F.regexp_extract(hit, p.regex, p.group)) >= p.least

        # A run of one class is found faster when only long ones match.
        regex = p.regex if p.group else p.regex.removesuffix("+") + f"{{{p.least - p.regex.find('['):d},}}"
        base.append(_spans(_matches(value, regex), p.kind, rank, long_enough))
    base = F.array_sort(F.concat(*base))
    tokens = []
    for rank, c in enumerate(classes, len(patterns)):
        letters = c.alphabet.replace("-", "") + ("-" if "-" in c.alphabet else "")
        regex = f"[{letters}]{{{c.window},}}"

        def random(hit, c=c):
            known = F.lit(False)
            for a in allowed:
                known = known | hit.rlike(f"^(?:{a})$")
            return F.when(known, False).otherwise(largest_entropy(hit, c.alphabet, c.window) >= c.bits)

        tokens.append(_spans(_matches(value, regex), c.kind, rank, random))
    found = docs.withColumn(into, F.struct(base.alias("base"), F.concat(*tokens).alias("more")))
    apart = F.filter(
        F.col(into)["more"],
        lambda m: ~F.exists(F.col(into)["base"], lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])),
    )
    return found.withColumn(into, F.array_sort(F.concat(F.col(into)["base"], apart)))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")


def secret_report(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document: secrets per pattern, a digest of the patterns' spans, and all spans as text."""
    found = find_secrets(docs.select(key, "text"))
    kinds = [p.kind for p in PATTERNS]
    base = F.filter("secrets", lambda s: s["kind"].isin(kinds))
    return found.select(
        key,
        *(_count(k).alias(f"n_{k}") for k in kinds),
        F.sha2(spans_text(base), 256).alias("base_sha256"),
        spans_text(F.col("secrets")).alias("spans"),
    )


def redact_secrets(docs: DataFrame, text: str = "text", mask: str = "[REDACTED]") -> DataFrame:
    """Replace every secret in the texts by ``mask``; all rows and columns stay.

    Overlapping secrets get one mask.  Texts without secrets, null and empty ones
    included, are unchanged, and so are repeated rows and very long texts apart from
    their secrets.  A column ``n_chars`` follows the new length.  An empty table gives an
    empty result.
    """
    # Helper columns get names that the table does not use.
    longest = max(map(len, docs.columns))
    spans, masked = "s" * (longest + 1), "m" * (longest + 1)
    found = find_secrets(docs, text, into=spans)

    def step(acc, s):
        gap = F.substr(F.col(text), acc["at"] + 1, s["start"] - acc["at"])
        return F.when(s["end"] <= acc["at"], acc).otherwise(
            F.struct(
                s["end"].alias("at"),
                F.when(s["start"] < acc["at"], acc["out"]).otherwise(F.concat(acc["out"], gap, F.lit(mask))).alias("out"),
            )
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate(
        spans, start, step, lambda acc: F.concat(acc["out"], F.substr(F.col(text), acc["at"] + 1, F.length(text)))
    )
    changed = F.size(spans) > 0
    out = found.withColumn(masked, F.when(changed, clean).otherwise(F.col(text)))
    columns = {text: F.col(masked)}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(changed, F.length(masked)).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return out.select(*(columns[c].alias(c) if c in columns else F.col(f"`{c}`") for c in docs.columns))
