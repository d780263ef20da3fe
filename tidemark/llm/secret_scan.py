"""Secrets in texts, with weak candidates reported only beside their other parts.

Three kinds are secrets by their form alone: values assigned to a password-like
name, cloud access identifiers, and long hexadecimal runs. Other strings (an
opaque token, an account name, an address of a service) mean little alone but
give access together. Such parts are linked by an interval join: a weak
candidate is reported if a complementary part starts within ``SCOPE``
characters of it in the same document.

Positions count code points, the end exclusive. Matches of one kind are
leftmost and do not overlap. Null and empty texts hold nothing. Rows with equal
key and text are scanned once and each gets the result; null keys and further
columns are allowed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import ensure_checkpoint_dir

#: Characters between the starts of parts that belong together.
SCOPE = 400


@dataclass(frozen=True)
class Kind:
    name: str
    role: str
    pattern: str
    value_group: int = 0
    shortest: int = 1
    base: bool = False


#: A whole run of token characters with digits, capitals and small letters. Hyphens and underscores
#: also join plain words, as in page addresses; with them, a digit must stand beside a letter.
_OPAQUE = (
    r"(?<![A-Za-z0-9/+_-])((?=[A-Za-z/+_-]*[0-9])(?=[a-z0-9/+_-]*[A-Z])(?=[A-Z0-9/+_-]*[a-z])"
    r"(?=[A-Za-z0-9/+]++(?![_-])|[A-Za-z0-9/+_-]*(?:[A-Za-z][0-9]|[0-9][A-Za-z]))[A-Za-z0-9/+_-]{32,})"
)

#: In the order in which spans with one start are listed.
KINDS = (
    Kind("assign", "secret", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, True),
    Kind("access", "identity", r"(AKIA[A-Z0-9]{16,})", base=True),
    Kind("hex", "secret", r"([0-9a-f]{24,})", base=True),
    Kind("opaque", "secret", _OPAQUE),
    Kind("account", "identity", r"""((?i:access_?key_?id|account_?name|client_?id|username|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@+/_.-]+)"""),
    Kind("endpoint", "endpoint", r"""([A-Za-z][A-Za-z0-9+.-]{1,20}://[^\x00-\x20"'<>]+)"""),
)

#: The roles that make a weak candidate of each role worth reporting.
COMPLEMENTS = {"secret": ("identity", "endpoint"), "identity": ("secret",), "endpoint": ("secret",)}

#: A text without any of these has no secret or identity part, and nothing to link.
TRIGGER = r"(?i:passw|secret|token|api_?key|key_?id|account_?name|client_?id|username|login)|AKIA[A-Z0-9]{16}|[0-9a-f]{24}|(?<![A-Za-z0-9/+_-])[A-Za-z0-9/+_-]{32}"

#: An assignment whose value is one word of letters, at most its first a capital, or such words with hyphens.
PLAIN_WORD = r"[:=]\x20*[\"']?[A-Za-z]?[a-z]+(?:-[a-z]+)*[.-]*$"

_KEY = ("doc_id", "_text_key")


def _matches(kind: Kind, order: int) -> Column:
    """The kind's matches in a text: lengths of each match, its value and the gap before it.

    Splitting at a pattern gives exactly the text between its matches, so the
    lengths add up to positions.
    """
    whole = F.regexp_extract_all("text", F.lit(f"({kind.pattern})"), F.lit(1))
    value = F.regexp_extract_all("text", F.lit(f"({kind.pattern})"), F.lit(kind.value_group + 1))
    gaps = F.slice(F.split("text", kind.pattern, -1), F.lit(1), F.size(whole))
    zipped = F.arrays_zip(gaps.alias("gap"), whole.alias("whole"), value.alias("value"))
    return F.transform(
        zipped,
        lambda m, i: F.struct(
            F.lit(order).alias("kind"),
            i.alias("nth"),
            F.length(m["gap"]).cast("long").alias("gap"),
            F.length(m["whole"]).cast("long").alias("size"),
            (F.length(m["value"]) >= kind.shortest).alias("good"),
        ),
    )


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("_text_key"))


def find_parts(docs: DataFrame) -> DataFrame:
    """Every match of every kind: key, kind (its place in ``KINDS``), start, stop."""
    found = _keyed(docs).where(F.col("text").rlike(TRIGGER))
    matches = F.concat(*(_matches(kind, k) for k, kind in enumerate(KINDS)))
    rows = found.select(*_KEY, F.explode(matches).alias("m")).select(*_KEY, "m.*").distinct()
    so_far = Window.partitionBy(*_KEY, "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stop = F.sum(F.col("gap") + F.col("size")).over(so_far)
    return rows.withColumn("stop", stop).where("good").select(*_KEY, "kind", (F.col("stop") - F.col("size")).alias("start"), "stop")


def link_parts(parts: DataFrame) -> DataFrame:
    """Keep base matches, and weak ones with a complementary part in scope.

    Parts are cut into blocks of one scope's length, of which only the first
    and last start per role are needed: a block next to a candidate's own is
    in scope if its nearest start is. So the join never pairs parts.
    """
    roles = F.array(*(F.lit(kind.role) for kind in KINDS))
    base = F.col("kind").isin([k for k, kind in enumerate(KINDS) if kind.base])
    placed = parts.select("*", roles[F.col("kind")].alias("role"), F.floor(F.col("start") / SCOPE).alias("block"))
    blocks = placed.groupBy(*_KEY, "role", "block").agg(F.min("start").alias("first"), F.max("start").alias("last"))
    wanted = F.create_map(*(x for role, others in COMPLEMENTS.items() for x in (F.lit(role), F.array(*map(F.lit, others)))))
    weak = (
        placed.where(~base)
        .select(*_KEY, "kind", "start", "stop", F.explode(wanted[F.col("role")]).alias("role"), "block")
        .select("*", F.explode(F.sequence(F.col("block") - 1, F.col("block") + 1)).alias("near"))
    )
    w, b = weak.alias("w"), blocks.alias("b")
    same = F.col("w.doc_id").eqNullSafe(F.col("b.doc_id")) & (F.col("w._text_key") == F.col("b._text_key"))
    in_scope = (F.col("b.last") >= F.col("w.start") - SCOPE) & (F.col("b.first") <= F.col("w.start") + SCOPE)
    linked = w.join(
        b, same & (F.col("w.role") == F.col("b.role")) & (F.col("w.near") == F.col("b.block")) & in_scope, "left_semi"
    )
    columns = [*_KEY, "kind", "start", "stop"]
    return parts.where(base).select(columns).unionByName(linked.select(columns).distinct())


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, an array of (start, kind, stop) in order.

    ``kind`` is the place in ``KINDS``. Only keys, hashes and matches are
    shuffled, never texts. The parts are checkpointed, so that each text is
    searched once, however often they are joined.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    spans = (
        link_parts(find_parts(docs).checkpoint())
        .groupBy(*_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("start", "kind", "stop"))).alias("spans"))
    )
    d, s = _keyed(docs).drop("text").alias("d"), spans.alias("s")
    same = F.col("d.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.col("d._text_key") == F.col("s._text_key"))
    none = F.array().cast("array<struct<start:bigint,kind:int,stop:bigint>>")
    return d.join(s, same, "left").select("d.doc_id", "d._text_key", F.coalesce("s.spans", none).alias("spans"))


def spans_text(spans: Column, base_only: bool = False) -> Column:
    """Spans as ``kind:start:end``, comma-joined in order."""
    names = F.array(*(F.lit(kind.name) for kind in KINDS))
    if base_only:
        strong = [k for k, kind in enumerate(KINDS) if kind.base]
        spans = F.filter(spans, lambda s: s["kind"].isin(strong))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["stop"])), ",")


def redact(docs: DataFrame, placeholder: str = "[secret]") -> DataFrame:
    """``docs`` with secrets and identities replaced; texts without one, and all other columns, stay as they are.

    Addresses of services stay, and so do assigned values that are plain words ("the secret: patience").
    """
    found = scan_secrets(docs).where(F.size("spans") > 0).distinct().alias("s")
    d = docs.withColumn("_text_key", F.xxhash64(F.coalesce("text", F.lit("")))).alias("d")
    same = F.col("d.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.col("d._text_key") == F.col("s._text_key"))
    text = F.col("d.text")
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))
    names = {kind.name: k for k, kind in enumerate(KINDS)}

    def worth_cutting(span: Column) -> Column:
        match = F.substring(text, (span["start"] + 1).cast("int"), (span["stop"] - span["start"]).cast("int"))
        return (span["kind"] != names["endpoint"]) & ((span["kind"] != names["assign"]) | ~match.rlike(PLAIN_WORD))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, (done["at"] + 1).cast("int"), F.greatest(span["start"] - done["at"], F.lit(0)).cast("int"))
        piece = F.when(span["start"] >= done["at"], F.concat(gap, F.lit(placeholder))).otherwise(F.lit(""))
        return F.struct(F.concat(done["out"], piece).alias("out"), F.greatest(done["at"], span["stop"]).alias("at"))

    finish = lambda done: F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))
    clean = F.when(F.col("s.spans").isNull(), text).otherwise(F.aggregate(F.filter("s.spans", worth_cutting), start, step, finish))
    columns = [clean.alias("text") if c == "text" else F.col(f"d.`{c}`") for c in docs.columns]
    return d.join(found, same, "left").select(columns)
