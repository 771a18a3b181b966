"""Language identification in two steps: the family first, then languages within it.

Texts become profiles of letter pairs and triples. Linear support vector machines, one
per family against the rest, choose the family. Within it, one machine per pair of
languages votes for one of the two.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.linear import fit_svm, sample_texts, sigmoid
from shoplens.llm.words import utf8

# Families of languages by ISO 639-1 code; a code not listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af fy lb yi",
    "romance": "fr es it pt ro ca gl oc la",
    "slavic": "ru uk be pl cs sk bg sr hr bs sl mk",
    "uralic": "fi et hu",
    "indic": "hi ur bn pa mr gu ne si",
    "semitic": "ar he am mt",
    "turkic": "tr az kk uz ky tt",
}
UNKNOWN = "und"
DIMS = 2048
PIECES = (30, 200)
_LETTER = regex.compile(r"\p{L}")

# A-Z become a-z; other letters stay; ASCII bytes that are no letters become spaces.
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[:128] = 32
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)


def profile(data: np.ndarray) -> np.ndarray:
    """Square roots of hashed pair and triple counts, scaled to length 1, and a constant."""
    data = _FOLD[np.concatenate(([32], data, [32]))]
    pairs = data[:-1] | data[1:] << np.uint32(8)
    triples = pairs[:-1] | data[2:] << np.uint32(16) | np.uint32(1 << 24)
    keys = np.concatenate((pairs, triples)) * np.uint32(0x9E3779B1) >> np.uint32(21)
    counts = np.sqrt(np.bincount(keys, minlength=DIMS)[:DIMS]).astype("float32")
    return np.append(counts / np.linalg.norm(counts), np.float32(1)) / np.float32(2 ** 0.5)


@dataclass
class LanguageModel:
    """Weights by family and by pair of languages in one family."""

    families: dict[str, list[str]]
    family_weights: dict[str, np.ndarray]
    pair_weights: dict[tuple[str, str], np.ndarray]

    def predict(self, x: np.ndarray) -> tuple[list[str], np.ndarray]:
        """The language of each profile and a score between 0 and 1."""
        names = list(self.families)
        margins = np.stack([x @ self.family_weights[name] for name in names], axis=1)
        chosen = margins.argmax(axis=1)
        score = sigmoid(3 * margins.max(axis=1)) if len(names) > 1 else np.ones(len(x))
        out = np.empty(len(x), dtype=object)
        for i, name in enumerate(names):
            rows = np.flatnonzero(chosen == i)
            if not len(rows):
                continue
            languages = self.families[name]
            votes = np.zeros((len(rows), len(languages)))
            for a, b in combinations(range(len(languages)), 2):
                share = sigmoid(3 * (x[rows] @ self.pair_weights[languages[a], languages[b]]))
                # Whole votes decide; the margins settle ties.
                votes[:, a] += (share >= 0.5) + share / 1000
                votes[:, b] += (share < 0.5) + (1 - share) / 1000
                best_pair = np.maximum(share, 1 - share)
                if len(languages) == 2:
                    score[rows] *= best_pair
            out[rows] = np.array(languages, dtype=object)[votes.argmax(axis=1)]
            if len(languages) > 2:
                score[rows] *= np.minimum(1, votes.max(axis=1) / (len(languages) - 1))
        return list(out), score


def train(labelled: DataFrame, *, per_language: int = 500, most: int = 10_000) -> LanguageModel:
    """Fit a model on columns text and lang; rows with a null in either are left out.

    The fit uses about ``per_language`` different texts of every language that occurs, fewer
    if these would be more than ``most`` in all; the driver holds about 50 KB for each text.
    Short pieces of each text are learned too, so that short texts are told apart.
    """
    rows = labelled.select("text", F.col("lang").cast("string")).dropna()
    sample = sample_texts(rows, rows.select(F.xxhash64("text").alias("key"), "lang"), "lang",
                          per_group=per_language, most=most)

    def profiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text, lang in zip(batch["text"], batch["lang"]):
                data = utf8(text)
                middle = len(data) // 3
                for part in (data, *(data[middle:middle + n] for n in PIECES)):
                    if len(part):
                        found.append((lang, profile(part).astype("float16").tobytes()))
            yield pd.DataFrame(found, columns=["lang", "profile"])

    # In a fixed order, equal samples give equal weights to the last digit.
    found = (sample.mapInPandas(profiles, "lang string, profile binary").toPandas()
             .sort_values(["lang", "profile"], ignore_index=True))
    if found.empty:
        return LanguageModel({}, {}, {})
    x = np.frombuffer(b"".join(found["profile"]), "float16").reshape(-1, DIMS + 1).astype("float32")
    lang = found["lang"].to_numpy()
    family_of = {code: name for name, codes in FAMILIES.items() for code in codes.split()}
    families: dict[str, list[str]] = {}
    for code in sorted(set(lang)):
        families.setdefault(family_of.get(code.lower(), code), []).append(code)
    family = np.array([family_of.get(code.lower(), code) for code in lang])
    pairs = [pair for codes in families.values() for pair in combinations(codes, 2)]
    return LanguageModel(
        families,
        {name: fit_svm(x, family == name) for name in families},
        {(a, b): fit_svm(x[both], lang[both] == a) for a, b in pairs
         for both in [(lang == a) | (lang == b)]})


def detect(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and score to every row of ``docs``, reading only its text, whole.

    A text that is null or has no letter gets ``und`` and score 0, as does every text
    when the model was fitted on no rows. Columns of the same names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        out = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0}, index=range(len(texts)))
        known = [i for i, text in enumerate(texts)
                 if text is not None and model.families and _LETTER.search(text)]
        for at in range(0, len(known), 500):
            part = known[at:at + 500]
            names, score = model.predict(np.stack([profile(utf8(texts.iloc[i])) for i in part]))
            out.loc[part, "lang_pred"] = names
            out.loc[part, "score"] = score
        return out

    # Called non-deterministic so that a filter on its result doesn't run it a second time.
    found = F.pandas_udf(predict, "lang_pred string, score double").asNondeterministic()
    return (docs.withColumn("_found", found("text"))
            .withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")})
            .drop("_found"))


def least_usual_score(labelled: DataFrame, model: LanguageModel, *, most_below: float = 0.001) -> float:
    """The score that all but a share ``most_below`` of rightly told texts reach.

    Texts in a language that was not learned mostly score less. All texts of known language are
    scored for it; copies of a text count as one. Without labelled texts it is 0.
    """
    known = labelled.select("text", F.col("lang").cast("string")).dropna()
    told = (detect(known, model).where("lang_pred = lang")
            .select(F.xxhash64("text").alias("key"), "lang", "score").distinct())
    return told.agg(F.percentile_approx("score", most_below, 10_000)).first()[0] or 0.0
