"""Language identification in two steps: the family first, then the language.

Texts are described by how often each hashed sequence of three bytes occurs.
Linear support vector machines tell the language families apart; within the
winning family, one machine per pair of its languages votes.  Closely related
languages are thus separated by machines that saw nothing else.  Many families
are first told apart in groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import stored
from .linear import Machines, fit_machines
from .words import SPACED_LOWER, text_runs

BUCKETS = 1024
UNDETERMINED = "und"
#: Groups that one set of machines tells apart, at most; a power of two.
BRANCHES = 16
#: Languages by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "lb", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "uralic": ["et", "fi", "hu"],
    "turkic": ["az", "kk", "tr", "uz"],
    "indo-aryan": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
}
FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages}


def describe(texts: pa.Array) -> Iterator[np.ndarray]:
    """Rows of unit length for runs of texts: square roots of the hashed sequences' frequencies."""
    for _, data, offsets in text_runs(texts):
        seen = SPACED_LOWER[data].astype(np.uint32)
        place = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        hashed = (seen[:-2] * np.uint32(0x9E3779B1) + seen[1:-1] * np.uint32(0x85EBCA77) + seen[2:] * np.uint32(0xC2B2AE3D)) if len(seen) > 2 else seen[:0]
        hashed ^= hashed >> np.uint32(15)
        hashed *= np.uint32(0x2C1B3C6D)
        inside = place[: len(hashed)] == place[2:] if len(seen) > 2 else np.zeros(0, bool)
        cell = place[: len(hashed)][inside] * BUCKETS + (hashed[inside] >> np.uint32(22))
        counts = np.sqrt(np.bincount(cell, minlength=(len(offsets) - 1) * BUCKETS).reshape(-1, BUCKETS))
        yield counts / np.maximum(np.sqrt((counts**2).sum(axis=1, keepdims=True)), 1)


class Model(NamedTuple):
    """Machines that choose a branch: a language, or a group of them with machines of its own."""

    machines: Machines
    branches: list[str | Model]

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language per row, and a confidence between 0 and 1."""
        place, sure = self.machines.votes(features)
        names = np.full(len(features), UNDETERMINED, object)
        for i, branch in enumerate(self.branches):
            own = np.flatnonzero(place == i)
            if isinstance(branch, str):
                names[own] = branch
            elif len(own):
                names[own], surer = branch.decide(features[own])
                sure[own] *= surer
        return names, sure

    def predict(self, texts: pa.Array) -> pa.Array:
        names, scores, letter = [], [], regex.compile(r"\p{L}").search
        for features in describe(texts):
            name, sure = self.decide(features)
            names += name.tolist()
            scores += sure.tolist()
        for i, text in enumerate(texts):
            if not text.is_valid or not letter(text.as_py()):
                names[i], scores[i] = UNDETERMINED, 0.0
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])


def leaves(group: str | list) -> list[str]:
    """All languages of nested lists."""
    return [group] if isinstance(group, str) else [name for part in group for name in leaves(part)]


def bundled(groups: list, centres: dict[str, np.ndarray]) -> list:
    """``groups`` in at most ``BRANCHES`` lists, nested as deep as needed, with similar ones together.

    Machines are needed per pair of branches; this way their number grows with the
    number of languages and not with its square.
    """
    if len(groups) <= BRANCHES:
        return groups
    parts = [groups]
    while len(parts) < BRANCHES:
        halves = []
        for part in parts:
            middle = np.stack([np.mean([centres[name] for name in leaves(group)], axis=0) for group in part])
            middle -= middle.mean(axis=0)
            order = np.argsort(middle @ np.linalg.svd(middle, full_matrices=False)[2][0], kind="stable")
            halves += [[part[i] for i in half] for half in np.array_split(order, 2)]
        parts = halves
    return [bundled(part, centres) if len(part) > 1 else part[0] for part in parts]


def fit(labelled: DataFrame, text: str, lang: str, per_language: int = 600) -> Model:
    """Learn every language from about ``per_language`` of its rows, or all if it has fewer.

    Rows are chosen at random with a fixed seed; null languages and texts are left
    out.  Their features (4 KB each) are written once, and the driver reads those of
    one group of languages at a time.  Without any labelled row, every text is ``und``.
    """
    labelled = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().orderBy("lang").collect()}
    if not counts:
        return Model(Machines([UNDETERMINED], [], np.zeros((BUCKETS, 0)), np.zeros(0)), [UNDETERMINED])

    def by_language(values: dict[str, float]) -> Column:
        return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])[F.col("lang")]

    @F.arrow_udf("array<float>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([x.astype(np.float32) for rows in describe(texts) for x in rows], pa.list_(pa.float32()))

    sample = labelled.where(F.rand(7) < by_language({name: per_language / n for name, n in counts.items()}))
    sample = stored(sample.select("lang", features("text").alias("features")).withColumn("place", F.xxhash64("features")), "languages")
    places: dict[str, list[int]] = {}
    for name, place in zip(*(column.to_pylist() for column in sample.select("lang", "place").toArrow().sort_by([("lang", "ascending"), ("place", "ascending")]).columns), strict=True):
        places.setdefault(name, []).append(place)

    def rows(most: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        """Languages and features of so many rows of each language."""
        last = {name: places[name][min(n, len(places[name])) - 1] for name, n in most.items()}
        found = sample.where(F.col("place") <= by_language(last)).toArrow().sort_by([("lang", "ascending"), ("place", "ascending")])
        return np.array(found["lang"].to_pylist(), object), found["features"].combine_chunks().flatten().to_numpy().reshape(-1, BUCKETS)

    def grow(groups: list) -> Model:
        machines = Machines([0], [], np.zeros((BUCKETS, 0)), np.zeros(0))
        if len(groups) > 1:
            branch = {name: i for i, group in enumerate(groups) for name in leaves(group)}
            sizes = [len(leaves(group)) for group in groups]
            names, described = rows({name: max(1, min(per_language, 4 * per_language // sizes[i])) for name, i in branch.items()})
            machines = fit_machines(described, np.array([branch[name] for name in names]), [*range(len(groups))])
        return Model(machines, [group if isinstance(group, str) else grow(group) for group in groups])

    families: dict[str, list[str]] = {}
    for name in places:
        families.setdefault(FAMILY_OF.get(name, name), []).append(name)
    groups = [own if len(own) > 1 else own[0] for _, own in sorted(families.items())]
    centres = {}
    if len(groups) > BRANCHES:
        names, described = rows(dict.fromkeys(places, max(1, 20_000 // len(places))))
        centres = {name: described[names == name].mean(axis=0) for name in places}
    return grow(bundled(groups, centres))


def identify(text: Column, model: Model) -> Column:
    """(lang, score) of ``text``: a learned language and a confidence between 0 and 1.

    A null text and one without letters are ``und`` with score 0.
    """
    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        return model.predict(texts)

    return predict(text)
