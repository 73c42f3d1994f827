"""Find credentials in texts: by the form of known kinds, and other strings by how random their characters follow each other.

Everything is a Spark SQL expression. Two character models, of random strings and of ordinary identifiers, give
each pair of neighbouring characters a log-likelihood ratio; a string whose sum is high enough is reported.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A named credential and its value, cloud access keys, and hexadecimal digests, in the order in which they are reported.
ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "random")
SHORTEST_VALUE = 6

# Identifiers that the character models learn from, and those long enough to be judged by them.
IDENTIFIER = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{12,}"
JUDGED = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}"
# A string is reported if it is this many times likelier as a random string; most strings in texts aren't random.
LIKELIER = 1e6

# Characters of identifiers lie between "+" and "z".
_FIRST, _CODES = ord("+"), ord("z") - ord("+") + 1
_SPAN = "struct<start:bigint,rank:int,stop:bigint>"
_BLOCK = 512


@dataclass(frozen=True)
class PairModel:
    """Log-likelihood ratio, random to ordinary, of each pair of characters; row by row from "+" to "z"."""

    ratios: tuple[float, ...]

    def score(self, text: Column) -> Column:
        """The sum over all pairs of an identifier; above 0 it looks random."""
        table = F.split(F.lit(",".join(f"{r:.6g}" for r in self.ratios)), ",").cast("array<double>")
        return F.aggregate(_pairs(text), F.lit(0.0), lambda total, pair: total + F.get(table, _pair_code(pair)))


def _pairs(text: Column) -> Column:
    """All pairs of neighbouring characters of an identifier."""
    return F.regexp_extract_all(text, F.lit(r"(?=([+-z][+-z]))"), F.lit(1))


def _pair_code(pair: Column) -> Column:
    return (F.ascii(pair) - _FIRST) * _CODES + F.ascii(F.substring(pair, 2, 1)) - _FIRST


def labelled_strings(texts: DataFrame, column: str = "text") -> DataFrame:
    """Training strings ``(text, random)`` of a table of texts, each once.

    Long identifiers are ordinary, but for those that hold an access key or a long hexadecimal number, which are
    random. So are the base64 and hexadecimal digests of all identifiers, which stand for kinds that the texts lack.
    """
    found = texts.select(F.explode(F.array_distinct(F.regexp_extract_all(column, F.lit(IDENTIFIER), F.lit(0)))).alias("text")).distinct()
    digest = F.sha2("text", 256)
    made = F.array(F.struct("text", F.col("text").rlike(f"{ACCESS_KEY}|{HEX}").alias("random")),
                   F.struct(F.rtrim(F.base64(F.unhex(digest)), F.lit("=")).alias("text"), F.lit(True).alias("random")),
                   F.struct(F.substring(digest, 1, 40).alias("text"), F.lit(True).alias("random")))
    return found.select(F.inline(made))


def fit(strings: DataFrame) -> PairModel:
    """Learn both character models from labelled strings ``(text, random)``; null texts and labels count for nothing.

    Only the counts of character pairs, 6,400 at most, reach the driver. Without strings every ratio is 0.
    """
    pairs = strings.where("random is not null").select("random", F.explode(_pairs(F.col("text"))).alias("pair"))
    counts = {False: [1.0] * _CODES**2, True: [1.0] * _CODES**2}
    for row in pairs.groupBy("random", _pair_code(F.col("pair")).alias("code")).count().collect():
        counts[row["random"]][row["code"]] += row["count"]
    logs = {}
    for kind, table in counts.items():
        firsts = [log(sum(table[i:i + _CODES])) for i in range(0, _CODES**2, _CODES)]
        logs[kind] = [log(n) - firsts[i // _CODES] for i, n in enumerate(table)]
    return PairModel(tuple(a - b for a, b in zip(logs[True], logs[False])))


def _sums_before(lengths: Column) -> Column:
    """For each element the sum of all before it, in blocks so that long arrays don't take quadratic time."""
    def within(part: Column, start: Column) -> Column:
        begin = F.struct(start.alias("sum"), F.array().cast("array<bigint>").alias("before"))
        return F.aggregate(part, begin, lambda s, n: F.struct((s["sum"] + n).alias("sum"), F.array_append(s["before"], s["sum"]).alias("before")),
                           lambda s: s["before"])

    parts = F.transform(F.sequence(F.lit(1), F.greatest(F.size(lengths), F.lit(1)), F.lit(_BLOCK)), lambda at: F.slice(lengths, at, _BLOCK))
    totals = F.transform(parts, lambda part: F.aggregate(part, F.lit(0).cast("bigint"), lambda s, n: s + n))
    return F.flatten(F.zip_with(parts, within(totals, F.lit(0).cast("bigint")), within))


def _with_matches(df: DataFrame, text: str, pattern: str, name: str, possible: str) -> DataFrame:
    """Add ``name``: all matches of ``pattern`` from left to right as ``(text, start, stop)`` in code points.

    Texts where the column ``possible`` is false can't have any and aren't searched.
    """
    size = lambda value: F.length(value).cast("bigint")
    found, ends, gaps = f"{name}_texts", f"{name}_before", f"{name}_gaps"
    df = df.withColumn(found, F.when(F.col(possible), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
                       .otherwise(F.array().cast("array<string>")))
    # What lies between the matches tells where they begin.
    df = df.withColumn(gaps, F.when(F.size(found) > 0, F.transform(F.split(text, pattern, -1), size)).otherwise(F.array().cast("array<bigint>")))
    df = df.withColumn(ends, F.when(F.size(found) > 0, _sums_before(F.zip_with(
        F.col(gaps), F.col(found), lambda gap, match: gap + F.coalesce(size(match), F.lit(0))))).otherwise(F.array().cast("array<bigint>")))
    starts = F.zip_with(ends, gaps, lambda before, gap: before + gap)
    matches = F.zip_with(found, starts, lambda match, start: F.struct(match.alias("text"), start.alias("start"), (start + size(match)).alias("stop")))
    return df.withColumn(name, F.slice(matches, F.lit(1), F.size(found))).drop(found, ends, gaps)


def _spans(matches: str, kind: str, keep=None) -> Column:
    kept = F.filter(matches, lambda m: keep(m["text"])) if keep else F.col(matches)
    return F.transform(kept, lambda m: F.struct(m["start"], F.lit(KINDS.index(kind)).alias("rank"), m["stop"]).cast(_SPAN))


def scan(docs: DataFrame, model: PairModel, column: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: an array of ``(start, rank, stop)`` by place, in code points, for all kinds.

    ``rank`` is the kind's place in ``KINDS``. Strings judged by ``model`` are reported only outside known
    credentials. Null and empty texts have none. Columns named ``_secrets_*`` must not exist in ``docs``.
    """
    df = docs.withColumn("_secrets_in", F.coalesce(F.col(column), F.lit("")))
    lower = F.lower("_secrets_in")
    named = lower.contains("token") | lower.contains("secret") | lower.contains("passw") | lower.contains("api")
    df = df.withColumns({"_secrets_named": named, "_secrets_long": F.col("_secrets_in").rlike(JUDGED)})
    patterns = {"assign": (ASSIGNED, "named"), "access": (ACCESS_KEY, "long"), "hex": (HEX, "long"), "random": (f"{ASSIGNED}|{JUDGED}", "long")}
    for kind, (pattern, possible) in patterns.items():
        df = _with_matches(df, "_secrets_in", pattern, f"_secrets_{kind}", f"_secrets_{possible}")
    known = "|".join([ASSIGNED, ACCESS_KEY, HEX])
    looks_random = lambda text: (text.rlike("[0-9]") & text.rlike("[A-Za-z]") & ~text.rlike(known)
                                 & (model.score(F.rtrim(text, F.lit("="))) > log(LIKELIER)))
    found = F.concat(
        _spans("_secrets_assign", "assign", lambda text: F.length(F.regexp_extract(text, ASSIGNED, 1)) >= SHORTEST_VALUE),
        _spans("_secrets_access", "access"), _spans("_secrets_hex", "hex"), _spans("_secrets_random", "random", looks_random))
    return df.withColumn("secrets", F.array_sort(found)).drop(*[f"_secrets_{name}" for name in ("in", "named", "long", *KINDS)])


def of_kinds(secrets: str, *kinds: str) -> Column:
    """Those of ``secrets`` that are of the given kinds."""
    ranks = [KINDS.index(kind) for kind in kinds]
    return F.filter(secrets, lambda s: s["rank"].isin(ranks))


def described(secrets: Column) -> Column:
    """Findings as text, ``kind:start:stop`` with commas between."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["stop"])), ",")
