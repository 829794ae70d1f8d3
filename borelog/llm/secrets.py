"""Finding credentials in texts through a trigram index.

From each rule's regular expression follow the trigrams that any match must hold, as
alternatives of which all trigrams are needed. An inverted index lists the documents
of every such trigram; intersecting its postings leaves the few documents where the
expression is worth running. A rule without mandatory trigrams runs on every text.
Only DataFrame functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _constants as op, _parser as parser

from pyspark.sql import Column, DataFrame, functions as F

from borelog.llm.tables import real_id, texts


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds matches leftmost first; those whose group ``value`` has fewer than
    ``least`` characters are dropped."""

    kind: str
    pattern: str
    value: int = 0
    least: int = 0
    base: bool = False


#: Base rules come first, in the order in which spans at one place are listed.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, True),
    Rule("access", r"AKIA[A-Z0-9]{16,}", base=True),
    Rule("hex", r"[0-9a-f]{24,}", base=True),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("payment", r"[sr]k_live_[A-Za-z0-9]{16,}"),
)


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Lower-case trigrams that a match of ``pattern`` must hold: all of at least one set.
    An empty set means that any text may match."""

    def of(nodes) -> list[frozenset[str]]:
        needed, literal = [[]], ""

        def flush() -> None:
            nonlocal literal
            here = [frozenset(literal[i:i + 3] for i in range(len(literal) - 2))]
            needed.append(here)
            literal = ""

        for kind, value in nodes:
            if kind is op.LITERAL and value < 128:
                literal += chr(value).lower()
                continue
            flush()
            if kind is op.SUBPATTERN:
                needed.append(of(value[3]))
            elif kind is op.BRANCH:
                needed.append([s for branch in value[1] for s in of(branch)])
            elif kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT) and value[0] > 0:
                needed.append(of(value[2]))
        flush()
        return list({frozenset().union(*choice) for choice in product(*filter(None, needed))})

    sets = of(parser.parse(pattern))
    return [s for s in sets if not any(other < s for other in sets)]


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: ``trigram, id, row`` for each of ``trigrams`` in each text."""
    folded = docs.select("id", "row", F.lower("text").alias("text"))
    return folded.select("id", "row", F.explode(F.array_compact(F.array(*[
        F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams]))).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``id, row, kinds``: the rules whose trigram query a text meets."""
    clauses = [(r.kind, i, t, len(s)) for r in rules for i, s in enumerate(trigram_query(r.pattern)) for t in s]
    table = docs.sparkSession.range(1).select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("kind"), F.lit(i).alias("clause"), F.lit(t).alias("trigram"), F.lit(n).alias("needed"))
        for k, i, t, n in clauses])).alias("c")).select("c.*")
    index = postings(docs, sorted({t for _, _, t, _ in clauses}))
    return (index.join(F.broadcast(table), "trigram")  # a row for each trigram of the rules
            .groupBy("id", "row", "kind", "clause", "needed").agg(F.count_distinct("trigram").alias("n"))
            .where("n = needed").groupBy("id", "row").agg(F.collect_set("kind").alias("kinds")))


def spans(text: Column, rule: Rule, order: int) -> Column:
    """``start, order, end, kind`` of the rule's matches, in code points, end exclusive."""
    gaps = F.split(text, rule.pattern, -1)
    found = F.when(F.size(gaps) > 1, F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)))
    value = F.when(F.size(gaps) > 1, F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.value)))
    empty = F.expr("cast(array() as array<struct<start: int, order: int, end: int, kind: string>>)")

    def add(state: Column, m: Column) -> Column:
        start = state["at"] + F.length(m["gap"])
        end = start + F.length(m["found"])
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(F.length(m["value"]) >= rule.least, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    matches = F.arrays_zip(F.slice(gaps, 1, F.size(gaps) - 1).alias("gap"), found.alias("found"), value.alias("value"))
    return F.coalesce(F.when(F.size(gaps) > 1, F.aggregate(
        matches, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda s: s["spans"])), empty)


def written(found: Column) -> Column:
    """Spans as ``kind:start:end``, by start, joined by commas."""
    return F.array_join(F.transform(F.array_sort(found), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_<kind>`` of the base rules,
    ``base_sha256`` of their written spans, and ``spans`` of all rules.

    Spans of one rule don't overlap, those of different rules may. NULL and empty
    texts have none. Rows that share an id are searched each by its own text. Columns
    other than ``doc_id`` and ``text`` are not used."""
    docs = texts(docs).withColumn("text", F.coalesce("text", F.lit("")))
    always = {r.kind for r in rules if frozenset() in trigram_query(r.pattern)}
    indexed = tuple(r for r in rules if r.kind not in always)
    found = docs.join(candidates(docs, indexed), ["id", "row"], "left") if indexed else docs
    for i, r in enumerate(rules):
        text = F.col("text") if r.kind in always else F.when(F.array_contains("kinds", r.kind), F.col("text"))
        found = found.withColumn(r.kind, spans(text, r, i))
    base = [r.kind for r in rules if r.base]
    return found.select(
        real_id("id").alias("doc_id"), *[F.size(k).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(written(F.concat(*base)), 256).alias("base_sha256"), written(F.concat(*[r.kind for r in rules])).alias("spans"))
