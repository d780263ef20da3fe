"""Quality rules as a ledger of failure bits, with policies applied afterwards.

Every rule is evaluated once per document. The ledger keeps the measurements
and one bit per failed rule; a policy is a named mask over those bits, so
thresholds that were measured once can be combined, replayed and compared
without reading a text again.

A null or empty text has no words and fails ``few_words``. Null keys, repeated
rows and further columns are kept as they are; an empty table gives an empty
ledger. Rules look at shares of a text, never at its language or source.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import WORD_PATTERN

#: Words in the windows whose repetition counts.
WINDOW = 5

#: Rule names in bit order, with the condition under which a document fails. Append only: bits are stored.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "shouting": "10 * n_capitals > 3 * word_chars",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "long_words": "word_chars > 40 * n_words",
}


@dataclass(frozen=True)
class Policy:
    """A version of the corpus rules: documents failing any of them are rejected."""

    name: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        bits = {name: 1 << k for k, name in enumerate(RULES)}
        return sum(bits[rule] for rule in self.rules)


BASE_POLICY = Policy("base", ("few_words", "repeated_words"))
CORPUS_POLICY = Policy("corpus-1", tuple(RULES))


def _repeated_word_count(hashes: Column, windows: Column) -> Column:
    """Words inside windows that occur at least twice, from the hash of every window.

    Windows are sorted with their places, so equal ones are neighbours; the
    places found are sorted again and each adds the words up to the next one.
    """
    let = lambda value, use: F.transform(F.array(value), use)[0]
    placed = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))

    def repeated(ordered: Column) -> Column:
        equal = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
        return F.sort_array(
            F.transform(
                F.filter(
                    ordered,
                    lambda w, k: equal(w, F.get(ordered, k + 1)) | ((k > 0) & equal(w, F.get(ordered, k - 1))),
                ),
                lambda w: w["i"],
            )
        )

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - s, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    found = let(F.sort_array(placed), lambda ordered: let(repeated(ordered), covered))
    distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(distinct, F.lit(0).cast("long")).otherwise(found)


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` without its text but with the measurements that the rules compare, and ``failed``, their bits.

    Windows are compared by a 64-bit hash.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words", "failed"]
    keep = [F.col(f"`{c}`") for c in docs.columns if c not in {"text", "_text", "_words", "_lines", "_hashes", "_windows", *names}]
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        *keep,
        text.alias("_text"),
        F.regexp_extract_all(text, F.lit(f"({WORD_PATTERN})")).alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias("_lines"),
    )
    counted = split.select(
        *keep,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("_text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
    )
    measured = [*keep, *names[:-2]]
    windows = F.transform(
        F.slice("_hashes", F.lit(1), F.greatest(F.size("_hashes") - (WINDOW - 1), F.lit(0))),
        lambda first, i: F.xxhash64(first, *(F.get(F.col("_hashes"), i + k) for k in range(1, WINDOW))),
    )
    repeats = counted.select(*measured, "_hashes", windows.alias("_windows")).select(
        *measured, _repeated_word_count(F.col("_hashes"), F.col("_windows")).alias("n_repeat_words")
    )
    bits = [F.when(F.expr(condition), F.lit(1 << k)).otherwise(F.lit(0)) for k, condition in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    row = F.struct(*(F.col(name) for name in names[:-1]), failed.cast("long").alias("failed"))
    # A one-row generator: filters on the result stay above it instead of evaluating the rules again below.
    return repeats.select(*keep, F.explode(F.array(row)).alias("_row")).select(*keep, "_row.*")


def apply_policy(ledger: DataFrame, policy: Policy, column: str = "kept") -> DataFrame:
    """Add whether each document passes every rule of the policy."""
    return ledger.withColumn(column, F.col("failed").bitwiseAND(F.lit(policy.mask)) == 0)


def ablations(ledger: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy rejects, and what would be kept without it.

    Documents are first counted per combination of failed rules, at most
    2^rules rows, and each rule reads those counts.
    """
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(policy.mask)).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("long").alias("bit")) for r in policy.rules))
    has = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (
        patterns.select("bits", "n", F.explode(rules).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.coalesce(F.sum(F.when(has, F.col("n"))), F.lit(0)).alias("rejected"),
            F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("rejected_alone"),
        )
    )
