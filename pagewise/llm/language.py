"""Language identification in two steps: first the family, then the language within it.

A text is a bag of hashed byte n-grams.  Telling families apart is easy, as
their words and letters differ; telling close relatives apart is not, so each
pair of languages of one family has a linear support vector machine of its own
that sees texts of these two only.  Families are told apart by the same kind of
machine.  With one machine per pair, a new language retrains its relatives
alone.

The machines of all pairs are trained in parallel, each by one task, on about
``PER_LANGUAGE`` texts per language (all, if there are fewer), drawn by a hash
of their ids.  Bags have a fixed size, so long texts cost no more memory than
short ones.

Texts that are null or have no letter get the language ``und`` and score 0, as
does every text when there was nothing to learn from.  Of languages that win
equally often, the first by name counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewise.llm.text import as_bytes

SIZES = (2, 3, 4)
BUCKET_BITS = 14
PER_LANGUAGE = 400
_SLICE = 1 << 18
_MIX = np.uint32(0x9E3779B1)

# ISO 639-1 codes of languages close enough to be mixed up; any other language is a family of its own
FAMILIES = {
    "germanic": "en de nl af lb fy",
    "nordic": "da no nb nn sv is fo",
    "romance": "fr es pt it ca gl oc ro",
    "slavic": "ru uk be bg mk sr hr bs sl cs sk pl",
    "baltic": "lt lv",
    "uralic": "fi et hu",
    "turkic": "tr az uz kk ky tk",
    "indic": "hi mr ne bn as gu pa",
    "iranian": "fa ps ku tg",
    "semitic": "ar he mt am",
    "malay": "id ms jv su tl",
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}


def family(language: str) -> str:
    """Family of a language code such as ``en`` or ``pt-BR``."""
    return _FAMILY_OF.get(language.lower().replace("_", "-").split("-")[0], language)


def bag(text: bytes) -> np.ndarray:
    """Hashed n-gram counts of a text; square roots keep frequent ones from ruling, the length is 1."""
    raw = np.frombuffer(b" " + text + b" ", np.uint8).astype(np.uint32)
    counts = np.zeros(1 << BUCKET_BITS)
    for size in SIZES:
        for at in range(0, len(raw) - size + 1, _SLICE):
            part = raw[at:at + _SLICE + size - 1]
            code = np.full(len(part) - size + 1, size, np.uint32)
            for i in range(size):
                code = code * np.uint32(257) + part[i:i + len(code)]
            counts += np.bincount((code * _MIX) >> np.uint32(32 - BUCKET_BITS), minlength=len(counts))
    counts = np.sqrt(counts)
    return (counts / max(1.0, np.linalg.norm(counts))).astype(np.float32)


def separate(bags: np.ndarray, signs: np.ndarray, cost: float = 10.0, rounds: int = 30, seed: int = 5) -> np.ndarray:
    """Weights of a linear support vector machine, found by coordinate ascent on its dual.

    Both sides weigh the same, however many texts they have.
    """
    rng = np.random.default_rng(seed)
    weights, alpha = np.zeros(bags.shape[1], np.float32), np.zeros(len(bags))
    squares = np.maximum(np.einsum("ij,ij->i", bags, bags), 1e-9)
    most = np.where(signs > 0, (signs < 0).mean(), (signs > 0).mean()) * 2 * cost
    for _ in range(rounds):
        for i in rng.permutation(len(bags)):
            moved = min(max(alpha[i] + (1 - signs[i] * float(weights @ bags[i])) / squares[i], 0.0), most[i])
            if moved != alpha[i]:
                weights += np.float32((moved - alpha[i]) * signs[i]) * bags[i]
                alpha[i] = moved
    return weights


@dataclass(frozen=True)
class Contest:
    """Classes, each pair of which has a machine; its weights point to the pair's first class."""

    classes: list[str]
    pairs: np.ndarray
    weights: np.ndarray

    def winner(self, features: np.ndarray) -> tuple[str, float]:
        """The class that wins most of its pairs, closeness counting, and its mean chance in them."""
        if len(self.classes) == 1:
            return self.classes[0], 1.0
        chance = 1 / (1 + np.exp(-4.0 * (self.weights @ features)))
        won = (np.bincount(self.pairs[:, 0], chance, len(self.classes))
               + np.bincount(self.pairs[:, 1], 1 - chance, len(self.classes))) / (len(self.classes) - 1)
        best = int(np.argmax(won))
        return self.classes[best], float(won[best])


@dataclass(frozen=True)
class LanguageModel:
    """One contest between the families and one within each family."""

    families: Contest | None
    languages: dict[str, Contest]

    def language(self, text: bytes) -> tuple[str, float]:
        if self.families is None:
            return "und", 0.0
        features = bag(text)
        kin, sure = self.families.winner(features)
        name, surer = self.languages[kin].winner(features)
        return name, sure * surer


def _contest(names: list[str], machines: dict[tuple[str, str], np.ndarray]) -> Contest:
    pairs = [(i, j) for j in range(len(names)) for i in range(j)]
    return Contest(names, np.array(pairs, np.int64).reshape(-1, 2),
                   np.array([machines[names[i], names[j]] for i, j in pairs], np.float32))


def _fit_pair(key: tuple, rows: pa.Table) -> pa.Table:
    """The machine of one pair of classes from the rows of both."""
    kind, first, second = (value.as_py() for value in key)
    rows = rows.sort_by([("draw", "ascending"), ("name", "ascending"), ("bag", "ascending")])
    bags = np.frombuffer(b"".join(rows["bag"].to_pylist()), np.float16).reshape(len(rows), -1).astype(np.float32)
    signs = np.where(np.array(rows["name"].to_pylist()) == first, 1.0, -1.0)
    return pa.table({"kind": [kind], "first": [first], "second": [second], "weights": [separate(bags, signs).tobytes()]})


def train(docs: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Learn from ``docs`` (doc_id, text, lang); rows without id, language or letters teach nothing."""
    spark = docs.sparkSession
    known = docs.where("doc_id IS NOT NULL AND lang IS NOT NULL AND rlike(text, '\\\\p{L}')")
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    # from 0 to 1, the same for copies of a row
    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([bag(text).astype(np.float16).tobytes() for text in texts.to_pylist()], pa.binary())

    names = sorted(sizes)
    if not names:
        return LanguageModel(None, {})
    relatives: dict[str, list[str]] = {}
    for name in names:
        relatives.setdefault(family(name), []).append(name)
    kins = sorted(relatives)
    # what each language takes part in: (kind, first class, second class, its own class)
    duels = [(name, "family", *sorted((kin, other)), kin) for kin in kins for name in relatives[kin]
             for other in kins if other != kin]
    duels += [(name, "language", *sorted((name, other)), name) for group in relatives.values() for name in group
              for other in group if other != name]
    machines: dict[str, dict] = {"family": {}, "language": {}}
    if duels:
        # both have a few rows per language
        pairs = spark.createDataFrame(duels, "lang string, kind string, first string, second string, name string")
        shares = spark.createDataFrame([(name, per_language / size) for name, size in sizes.items()], "lang string, share double")
        chosen = (known.select("lang", "text", draw.alias("draw")).join(F.broadcast(shares), "lang").where("draw < share")
                  .dropDuplicates(["lang", "draw"]))
        bags = chosen.select("lang", "draw", packed(as_bytes(F.lower("text"))).alias("bag"))
        fitted = (bags.join(F.broadcast(pairs), "lang").drop("lang").groupBy("kind", "first", "second")
                  .applyInArrow(_fit_pair, "kind string, first string, second string, weights binary"))
        for row in fitted.collect():
            machines[row["kind"]][row["first"], row["second"]] = np.frombuffer(row["weights"], np.float32)
    return LanguageModel(_contest(kins, machines["family"]),
                         {kin: _contest(group, machines["language"]) for kin, group in relatives.items()})


def language(model: LanguageModel, text: str | Column = "text") -> Column:
    """Column struct<name, score> with the language of a text column and a score from 0 to 1."""
    text = F.col(text) if isinstance(text, str) else text

    @F.arrow_udf("name string, score double")
    def named(texts: pa.Array) -> pa.Array:
        found = [("und", 0.0) if text is None else model.language(text) for text in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([name for name, _ in found], pa.string()),
                                           pa.array([score for _, score in found], pa.float64())], ["name", "score"])

    return named(F.when(text.rlike(r"\p{L}"), F.lower(text).cast("binary")))
