"""Credentials in texts: patterns find them, and their spread over owners tells examples from live ones.

Everything here is DataFrame expressions. Places count code points; an end is exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termflow.llm.quality import let
from termflow.llm.storage import saved

_NAME = r"(?i:password|passwd|secret|token|api_?key)"
_GIVEN = r"""["']?\x20*[:=]\x20*["']?"""

# Kind, pattern, and the group and least length of the part that must be long enough. Matches
# of the first three always count.
KINDS = {
    "assign": (_NAME + _GIVEN + r"([A-Za-z0-9+/_.=-]+)", 1, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
# Matches of these count only if their value looks live.
SUSPECTED = {
    "prefixed": (r"\b(?:gh[opsu]_|glpat-|xox[abprs]-|sk_live_|AIza)[A-Za-z0-9_-]{16,}", 0, 20),
    "jwt": (r"\beyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}", 0, 32),
    "mixed": (r"\b(?=[A-Za-z+/]{0,40}[0-9])(?=[0-9A-Z+/]{0,40}[a-z])(?=[0-9a-z+/]{0,40}[A-Z])[A-Za-z0-9+/]{40,}={0,2}", 0, 40),
}
ORDER = [*KINDS, *SUSPECTED]


def running_sum(values: Column) -> Column:
    """Sum of each element and all before it, by doubling steps."""
    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values) + 1)).cast("int"))
    before = lambda sums, i, k: F.coalesce(F.get(sums, i - F.pow(F.lit(2), k).cast("int")), F.lit(0))
    return F.aggregate(steps, values, lambda sums, k: F.transform(sums, lambda x, i: x + before(sums, i, k)))


def matches(text: Column, kind: str) -> Column:
    """All long enough matches of a kind, leftmost first, as ``start, end, kind, value``.

    A match that is too short is dropped, and the search goes on behind it.
    """
    pattern, group, least = (KINDS | SUSPECTED)[kind]
    spans = lambda found: let(
        F.zip_with(F.split(text, pattern, -1), found, lambda gap, own: F.char_length(gap) + F.coalesce(F.char_length(own), F.lit(0))),
        lambda lengths: let(running_sum(lengths), lambda ends: F.transform(found, lambda own, i: F.struct(
            (F.get(ends, i) - F.char_length(own)).cast("long").alias("start"), F.get(ends, i).cast("long").alias("end"),
            F.lit(ORDER.index(kind)).alias("kind"), F.regexp_extract(own, pattern, group).alias("value"),
        ))),
    )
    none = F.expr("cast(array() as array<struct<start:bigint,end:bigint,kind:int,value:string>>)")
    every = let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) == 0, none).otherwise(spans(found)))
    return F.filter(every, lambda m: F.char_length(m["value"]) >= least)


def find_secrets(docs: DataFrame, owner: Column | None = None, repository: Column | None = None, widely: int = 3) -> DataFrame:
    """Secrets of each document: ``doc_id, base, suspected, examples``.

    ``base`` has the matches of the plain patterns and ``suspected`` further credential-like
    values that look live: ``start, end, kind, value``. The corpus decides: a value that ``widely`` owners
    have is a widely copied example, and so is one of two owners or more in twice as many
    repositories. Any other is specific to its owner. ``examples`` counts the document's base values that
    are such copies.

    By default a row's ``source`` is its repository, and the part before a ``/`` the owner.
    Null and empty texts have no secrets. Every row gets a row; rows without a source count as
    one owner.
    """
    found = _matched(docs, F.col("doc_id").cast("long").alias("doc_id"), owner, repository)
    return _judged(found, widely).select("doc_id", "base", "suspected", "examples")


def _matched(docs: DataFrame, kept: Column, owner: Column | None = None, repository: Column | None = None) -> DataFrame:
    """Stored matches of all patterns in each row, beside the column ``kept``."""
    source = F.coalesce(F.col("source").cast("string"), F.lit("")) if "source" in docs.columns else F.lit("")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    joined = lambda kinds: F.sort_array(F.concat(*(matches(text, k) for k in kinds)))
    return saved(
        docs.select(
            kept, F.monotonically_increasing_id().alias("row"),
            (F.split_part(source, F.lit("/"), F.lit(1)) if owner is None else owner).alias("owner"),
            (source if repository is None else repository).alias("repository"),
            joined(KINDS).alias("base"), joined(SUSPECTED).alias("suspected"),
        ),
        "secrets",
    )


def _judged(found: DataFrame, widely: int, among: Column | None = None) -> DataFrame:
    """Take widely copied values out of ``suspected``, in all rows or those ``among`` marks."""
    values = found.select("row", "owner", "repository", F.explode(F.concat("base", "suspected")).alias("m"))
    values = values.select("row", "owner", "repository", F.sha2("m.value", 256).alias("hash"))
    spread = values.groupBy("hash", "owner", "repository").agg(F.count(F.lit(1)).alias("n"))
    spread = spread.groupBy("hash", "owner").agg(F.count(F.lit(1)).alias("repositories"))
    spread = spread.groupBy("hash").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"))
    examples = spread.where((F.col("owners") >= widely) | ((F.col("owners") > 1) & (F.col("repositories") >= 2 * widely)))
    copied = values.join(examples, "hash").groupBy("row").agg(F.collect_set("hash").alias("copied"))
    example = lambda m: F.array_contains(F.coalesce("copied", F.array().cast("array<string>")), F.sha2(m["value"], 256))
    asked = found if among is None else found.where(among)
    return asked.join(copied, "row", "left").select(
        *(c for c in found.columns if c != "suspected"),
        F.filter("suspected", lambda m: ~example(m)).alias("suspected"),
        F.size(F.filter("base", example)).cast("long").alias("examples"),
    )


def spans_text(found: Column) -> Column:
    """``kind:start:end`` of each match by start, then kind, joined by commas."""
    names = F.array(*(F.lit(k) for k in ORDER))
    ordered = F.sort_array(F.transform(found, lambda m: F.struct(m["start"], m["kind"], m["end"])))
    return F.array_join(F.transform(ordered, lambda m: F.concat_ws(":", F.get(names, m["kind"]), m["start"], m["end"])), ",")


def masked(text: Column, found: Column, mask: str) -> Column:
    """``text`` with the value of each match replaced by ``mask``. Values that overlap become one mask."""
    spans = F.sort_array(F.transform(found, lambda m: F.struct((m["end"] - F.char_length(m["value"])).alias("start"), m["end"].alias("end"))))
    part = lambda start, end: text.substr((start + 1).cast("int"), (end - start).cast("int"))
    before = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).cast("long").alias("at"))
    cut = lambda done, span: F.struct(
        F.when(span["start"] < done["at"], done["parts"]).otherwise(F.concat(done["parts"], F.array(part(done["at"], span["start"]), F.lit(mask)))).alias("parts"),
        F.greatest(done["at"], span["end"]).alias("at"),
    )
    return F.aggregate(spans, before, cut, lambda done: F.concat(F.array_join(done["parts"], ""), part(done["at"], F.char_length(text))))


def redact_secrets(docs: DataFrame, mask: str = "[SECRET]", widely: int = 3) -> DataFrame:
    """``docs`` with every secret value in ``text`` replaced by ``mask``, and ``n_chars`` recounted.

    Base matches always go, and suspected values if they look live. The same characters elsewhere in the text
    stay, and so do all other columns, a text without secrets, and a null text. Only texts with
    suspected values are shuffled.
    """
    found = _matched(docs, F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"))
    suspicious = F.size("suspected") > 0
    settled = found.where(~suspicious).select("document", "base")
    settled = settled.union(_judged(found, widely, suspicious).select("document", F.concat("base", "suspected")))
    own = {c: F.col("document").getField(c) for c in docs.columns}
    text = masked(own["text"], F.col("base"), mask)
    changed = {"text": text} | ({"n_chars": F.char_length(text).cast("long")} if "n_chars" in own else {})
    return settled.select(*(F.when(F.size("base") > 0, changed[c]).otherwise(x).alias(c) if c in changed else x.alias(c) for c, x in own.items()))
