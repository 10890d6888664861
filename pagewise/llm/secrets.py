"""Secret scan over a trigram inverted index.

From each rule's pattern follows what its matches must contain: a Boolean query
over trigrams.  The index holds, for the trigrams that any rule asks for, the
documents that have them.  Counting a document's postings per alternative
intersects them, and only documents left over are searched with the pattern
itself.  A rule without mandatory trigrams, such as a run of hex digits, reads
every document.  All of it is built-in functions.

Matches are found with Java's regular expressions: leftmost, not overlapping,
per rule.  Spans are in characters, the end exclusive.
"""

from __future__ import annotations

import itertools
import re._constants as rc
import re._parser as rp
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches whose ``group`` has fewer than ``least`` characters are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


# the kinds every scan reports
BASE = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),  # a shorter run has no longer one inside, so the length can be in the pattern
    Rule("hex", r"[0-9a-f]{32,}"),
)
# public formats of other credentials
MORE = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
    Rule("login_url", r"[a-z][a-z0-9+.-]{1,20}://[^\s/:@]{1,64}:[^\s/:@]{3,64}@"),
)
_MOST_STRINGS = 64


def _joined(left: set[str], right: set[str]) -> set[str] | None:
    return {a + b for a, b in itertools.product(left, right)} if len(left) * len(right) <= _MOST_STRINGS else None


def mandatory_strings(pattern: str) -> list[set[str]]:
    """Sets of lower-case strings: a match holds at least one string of every set."""
    found: list[set[str]] = []

    def strings(item) -> set[str] | None:
        """All strings that a part of the pattern can match, or None if they are too many."""
        op, value = item
        if op is rc.LITERAL:
            return {chr(value).lower()}
        if op is rc.IN and all(x[0] is rc.LITERAL for x in value):
            return {chr(x[1]).lower() for x in value}
        if op is rc.SUBPATTERN:
            return every(value[-1])
        if op is rc.BRANCH:
            parts = [every(x) for x in value[1]]
            return set().union(*parts) if all(parts) else None
        if op in (rc.MAX_REPEAT, rc.MIN_REPEAT) and value[1] == 1:
            inner = every(value[2])
            return inner and inner | {""} if value[0] == 0 else inner
        return None

    def every(items) -> set[str] | None:
        total: set[str] | None = {""}
        for item in items:
            part = strings(item)
            total = _joined(total, part) if part else None
            if total is None:
                return None
        return total

    def walk(items) -> None:
        run: set[str] = {""}
        for item in items:
            part = strings(item)
            longer = _joined(run, part) if part else None
            if longer is None:
                found.append(run)
                run = part or {""}
                if part is None and item[0] is rc.SUBPATTERN:
                    walk(item[1][-1])
                elif part is None and item[0] in (rc.MAX_REPEAT, rc.MIN_REPEAT) and item[1][0]:
                    walk(item[1][2])
            else:
                run = longer
        found.append(run)

    walk(rp.parse(pattern))
    return [x for x in found if min(map(len, x)) >= 3]


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives, each a set of trigrams that a text must hold all of; none if the pattern has no mandatory trigram."""
    sets = mandatory_strings(pattern)
    if not sets:
        return []
    best = min(sets, key=lambda x: (len(x), -min(map(len, x))))
    found = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in best}
    # an alternative that asks for more than another adds nothing
    return sorted((x for x in found if not any(y < x for y in found)), key=sorted)


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings (trigram, doc_id) of the given lower-case trigrams."""
    low = docs.select("doc_id", F.lower("text").alias("_low"))
    held = F.array_compact(F.array(*[F.when(F.contains("_low", F.lit(t)), F.lit(t)) for t in trigrams]))
    return low.select("doc_id", held.alias("_held")).select(F.explode("_held").alias("trigram"), "doc_id")


def candidates(postings: DataFrame, rules: dict[str, list[frozenset[str]]]) -> DataFrame:
    """(doc_id, kinds): the rules, by kind, that have an alternative whose postings all hold the document."""
    meets = [F.when(F.greatest(F.lit(False), *[
        F.forall(F.lit(sorted(need)), lambda t: F.array_contains("held", t)) for need in query]), F.lit(kind))
        for kind, query in rules.items()]
    # a document has at most as many different postings as the rules have trigrams
    held = postings.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))
    return held.select("doc_id", F.array_compact(F.array(*meets)).alias("kinds")).where("size(kinds) > 0")


def _spans(text: Column, rule: Rule) -> Column:
    """Array of (start, end, kind) of a rule's matches, from the lengths of the matches and of what lies between."""
    pattern = F.lit(rule.pattern)
    between = F.transform(F.split(text, rule.pattern, -1), lambda x: F.length(x))
    size = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda x: F.length(x))
    held = (F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), lambda x: F.length(x))
            if rule.group else size)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<s:int,e:int,k:string>>").alias("spans"))

    def step(state: Column, match: Column) -> Column:
        begin = state["at"] + match["between"]
        end = begin + match["size"]
        span = F.struct(begin.alias("s"), end.alias("e"), F.lit(rule.kind).alias("k"))
        return F.struct(end.alias("at"), F.when(match["held"] >= rule.least, F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    matches = F.transform(F.arrays_zip(size.alias("size"), held.alias("held"), F.slice(between, 1, F.size(size)).alias("between")),
                          lambda x: x)
    return F.aggregate(matches, start, step, lambda state: state["spans"])


def scan(docs: DataFrame, rules: tuple[Rule, ...] = BASE + MORE) -> DataFrame:
    """Rows of ``docs`` (doc_id, text) with ``secrets``: an array of (s, e, k) by start, then in the order of rules.

    A null text has no secrets.  Rows that share a doc_id are candidates
    together and searched each on its own, so repeated ids and null ids are safe.
    """
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    indexed = {kind: query for kind, query in queries.items() if query}
    trigrams = sorted({t for query in indexed.values() for need in query for t in need})
    found = candidates(trigram_index(docs, trigrams), indexed).select(F.col("doc_id").alias("_id"), F.col("kinds").alias("_kinds"))
    known = docs.join(found, docs["doc_id"].eqNullSafe(F.col("_id")), "left")
    none = F.array().cast("array<struct<s:int,e:int,k:string>>")
    text = F.coalesce("text", F.lit(""))
    spans = [F.when(F.array_contains("_kinds", rule.kind) if queries[rule.kind] else F.rlike(text, F.lit(rule.pattern)),
                    _spans(text, rule)).otherwise(none) for rule in rules]
    order = F.create_map(*[F.lit(x) for i, rule in enumerate(rules) for x in (rule.kind, i)])
    ranked = F.array_sort(F.transform(F.concat(*[F.coalesce(s, none) for s in spans]),
                                      lambda x: F.struct(x["s"], order[x["k"]].alias("o"), x["e"], x["k"])))
    return known.select(*[docs[c] for c in docs.columns], F.transform(
        ranked, lambda x: F.struct(x["s"].alias("s"), x["e"].alias("e"), x["k"].alias("k"))).alias("secrets"))


def written(secrets: Column) -> Column:
    """Spans as comma-joined kind:start:end."""
    return F.array_join(F.transform(secrets, lambda x: F.concat_ws(":", x["k"], x["s"], x["e"])), ",")


def redacted(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """The text with every stretch covered by spans replaced by ``mark``."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    whole = F.aggregate(secrets, start, lambda state, x: F.struct(
        F.greatest(state["at"], x["e"]).alias("at"),
        F.when(x["s"] >= state["at"], F.concat(state["parts"], F.array(
            F.substring(text, state["at"] + 1, x["s"] - state["at"]), F.lit(mark)))).otherwise(state["parts"]).alias("parts")),
        lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, whole).otherwise(text)
