"""Language of a text: first its family, then the language within the family.

Both steps ask linear support vector machines, one for each pair of families and one for each pair of
languages of a family, so that close languages are told apart by what differs between them alone. The
features are the shares of a text's byte trigrams, in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.common import slices
from stratus.llm.linear_models import fit_svm, logistic, sample_labelled

#: Families of languages by ISO 639-1 code. Any other language is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tt uz",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "iranian": "fa ku ps tg",
    "semitic": "am ar he mt",
    "dravidian": "kn ml ta te",
    "malayo-polynesian": "id jv mg ms su tl",
}
UNKNOWN = "und"
#: Documents of each language that the machines learn from.
ROWS_PER_LANGUAGE = 800
_BITS = 13


def _family(language: str) -> str:
    return next((name for name, codes in FAMILIES.items() if language in codes.split()), language)


def trigrams(data: np.ndarray) -> np.ndarray:
    """The slot of the trigram that begins at each byte but the last two."""
    d = data.astype(np.uint32)
    code = (d[:-2] << 16 | d[1:-1] << 8 | d[2:]) * np.uint32(2654435761)
    return code >> np.uint32(32 - _BITS)


@dataclass
class LanguageModel:
    """Machines by pair of names: a positive margin speaks for the first."""

    families: dict[str, list[str]]
    machines: dict[tuple[str, str], np.ndarray]

    def _winners(self, names: list[str], margins: dict[tuple[str, str], np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
        """The index of the name with most won pairs for each text, and its least margin; ties go by margin."""
        votes, least = np.zeros((len(names), n)), np.full((len(names), n), np.inf)
        for a, b in combinations(range(len(names)), 2):
            m = margins[names[a], names[b]]
            for k, own in ((a, m), (b, -m)):
                votes[k] += (own > 0) + 1e-3 * np.tanh(own)
                least[k] = np.minimum(least[k], own)
        best = votes.argmax(0)
        return best, least[best, np.arange(n)]

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and score (0 to 1) of each lower-case text."""
        n = len(offsets) - 1
        if not self.families:
            return np.full(n, UNKNOWN, object), np.zeros(n)
        slots = trigrams(data) if len(data) > 2 else np.zeros(0, np.uint32)
        ends = np.maximum(offsets[1:] - 2, offsets[:-1])
        ends, starts = np.minimum(ends, len(slots)), np.minimum(offsets[:-1], len(slots))
        margins = {}
        for pair, weights in self.machines.items():
            sums = np.r_[0, np.cumsum(weights[slots], dtype=np.float64)]
            margins[pair] = (sums[ends] - sums[starts]) / np.maximum(1, ends - starts) * _SCALE + weights[-1]
        names = sorted(self.families)
        family, sure = self._winners(names, margins, n)
        out, score = np.empty(n, object), np.ones(n)
        for k, name in enumerate(names):
            members = self.families[name]
            own = family == k
            language, within = self._winners(members, margins, n)
            out[own] = np.array(members, object)[language[own]]
            score[own] = logistic(3 * np.minimum(sure, within)[own])
        return out, score


#: Trigram shares are small; this brings the rows near unit length.
_SCALE = 20.0


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The trigrams of every text of three bytes or more, with their scaled shares."""
    for batch in batches:
        lower = batch.set_column(batch.schema.get_field_index("text"), "text", pc.utf8_lower(batch.column("text")))
        for rows, data, offsets in slices([lower]):
            long = np.flatnonzero(np.diff(offsets) > 2)
            found = [np.unique(trigrams(data[offsets[k] : offsets[k + 1]]), return_counts=True) for k in long]
            slots = pa.array([slot.astype(np.int32) for slot, _ in found], pa.list_(pa.int32()))
            shares = pa.array([(_SCALE * n / n.sum()).astype(np.float32) for _, n in found], pa.list_(pa.float32()))
            kept = rows.take(pa.array(long))
            yield pa.RecordBatch.from_arrays([kept.column("doc_id"), kept.column("label"), slots, shares], ["doc_id", "label", "slots", "shares"])


def fit_language(labelled: DataFrame, rows: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learns from columns doc_id, text and lang; reads at most ``rows`` texts of each language.

    Rows without lang, and texts under three bytes, teach nothing. Whole texts are counted on the executors, which
    send the trigrams that occur. A model that has learned no language takes every text for UNKNOWN.
    """
    labels = labelled.select("doc_id", F.col("lang").alias("label"))
    table = sample_labelled(labelled, labels, rows).mapInArrow(_shares, "doc_id long, label string, slots array<int>, shares array<float>").toArrow()
    features = {}
    for language in sorted(pc.unique(table["label"]).to_pylist()):
        own = table.filter(pc.field("label") == language).sort_by("doc_id")
        features[language] = np.zeros((len(own), 1 << _BITS), np.float32)
        texts = np.repeat(np.arange(len(own)), pc.list_value_length(own["slots"]).to_numpy())
        features[language][texts, pc.list_flatten(own["slots"]).to_numpy()] = pc.list_flatten(own["shares"]).to_numpy()
    languages = list(features)
    families: dict[str, list[str]] = {}
    for language in languages:
        families.setdefault(_family(language), []).append(language)

    def machine(first: list[str], second: list[str]) -> np.ndarray:
        rows = np.concatenate([features[x] for x in (*first, *second)])
        n = sum(len(features[x]) for x in first)
        return fit_svm(rows, np.where(np.arange(len(rows)) < n, 1, -1).astype(np.float32)).astype(np.float32)

    machines = {(a, b): machine(families[a], families[b]) for a, b in combinations(sorted(families), 2)}
    for members in families.values():
        machines |= {(a, b): machine([a], [b]) for a, b in combinations(members, 2)}
    return LanguageModel(families, machines)


def predict_language(model: LanguageModel, docs: DataFrame) -> DataFrame:
    """doc_id, lang_pred and score of every row; a null text, or one without a letter, is UNKNOWN with score 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            has_letter = pc.fill_null(pc.match_substring_regex(batch.column("text"), r"\p{L}"), False)
            lower = batch.set_column(1, "text", pc.utf8_lower(batch.column("text"))).append_column("known", has_letter)
            for rows, data, offsets in slices([lower]):
                language, score = model.predict(data, offsets)
                known = rows.column("known").to_numpy(zero_copy_only=False)
                names = pa.array(np.where(known, language, UNKNOWN), pa.string())
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), names, pa.array(np.where(known, score, 0.0))], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
