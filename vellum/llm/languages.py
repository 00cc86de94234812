"""Language identification by the nearest of several centroids per language.

Texts become TF-IDF vectors of letter n-grams, scaled to length 1. The
vectors of each language's sample are clustered, and a text takes the language
of the centroid with the highest cosine. Texts that lie much farther from every
centroid than sampled texts with as many different n-grams usually do are rejected.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.sources.tables import read_table

UNKNOWN = "und"
DIMENSIONS = 4096

#: Rows that the model is fitted on, over all languages: about 64 MB of vectors.
SAMPLE_ROWS = 4000
CENTROIDS = 4

#: A text is rejected when its cosine is below this part of the median of sampled texts with as
#: many different n-grams. The fewer there are, in short or repetitive texts, the farther a text lies from any centroid.
MARGIN = 0.7

_GRAMS = ((0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D), (0x27D4EB2F, 0x165667B1))


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_counts(text: str | None, block: int = 1 << 20) -> np.ndarray | None:
    """Hashed counts of letter pairs and triples, words set apart by spaces; None without any letter."""
    counts, lettered = np.zeros(DIMENSIONS), False
    for start in range(0, len(text or ""), block):
        code = np.frombuffer(text[max(0, start - 2):start + block].lower().encode("utf-32-le", "replace"), np.uint32)
        letter = _letters()[code]
        lettered = lettered or bool(letter.any())
        within = letter | np.append(start > 0, letter[:-1])  # one space for whatever lies between two words
        code = np.concatenate([[32] * (start == 0), np.where(letter, code, 32)[within], [32]]).astype(np.uint32)
        for factors in _GRAMS:
            mixed = sum(code[k:len(code) - len(factors) + 1 + k] * np.uint32(f) for k, f in enumerate(factors))
            counts += np.bincount(mixed >> np.uint32(20), minlength=DIMENSIONS)
    return counts if lettered else None


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


@dataclass
class LanguageModel:
    """Centroids (one row each) with their languages, and usual cosines by the logarithm of a text's different n-grams."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    levels: np.ndarray
    usual: np.ndarray

    def predict(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each row of counts, and the cosine."""
        cosine = _unit(np.log1p(counts) * self.idf) @ self.centroids.T
        best = cosine.argmax(axis=1)
        return best, np.clip(cosine[np.arange(len(best)), best], 0, 1)

    def lowest(self, sizes: np.ndarray) -> np.ndarray:
        """The lowest accepted cosines of texts with so many different n-grams."""
        return MARGIN * np.interp(np.log2(sizes), self.levels, self.usual)


def clustered(vectors: np.ndarray, clusters: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means, started from vectors at even steps from the mean, so that outliers get no cluster of their own."""
    clusters = min(clusters, len(vectors))
    by_mean = np.argsort(vectors @ vectors.mean(axis=0), kind="stable")
    centres = vectors[by_mean[(2 * np.arange(clusters) + 1) * len(vectors) // (2 * clusters)]]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = (nearest == np.arange(len(centres))[:, None]).astype(vectors.dtype) @ vectors
        centres = np.where(sums.any(axis=1, keepdims=True), _unit(sums), centres)
    return centres


def fit(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """Fit on about ``sample_rows`` rows of (doc_id, text, lang), as many for each language.

    Rows are picked by a hash of their id, so a rerun picks the same. None
    when no row has both a language and a letter.
    """
    labelled = labelled.where("lang IS NOT NULL")
    sizes = dict(labelled.groupBy("lang").count().collect())
    if not sizes:
        return None
    chance = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, sample_rows / len(sizes) / n)])
    drawn = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("sample")), F.lit(2**32)) / 2**32

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if (counts := gram_counts(text.as_py())) is not None:
                    at = np.flatnonzero(counts)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang]), pa.array([at.astype(np.uint16).tobytes()]),
                         pa.array([counts[at].astype(np.float32).tobytes()])], ["lang", "grams", "counts"])

    rows = (labelled.where(drawn < F.element_at(chance, F.col("lang"))).select("lang", "text")
            .mapInArrow(read, "lang string, grams binary, counts binary").collect())
    if not rows:
        return None
    rows.sort()
    names = [r[0] for r in rows]
    vectors, sizes = np.zeros((len(rows), DIMENSIONS), np.float32), np.zeros(len(rows))
    for k, (_, grams, counts) in enumerate(rows):
        counts = np.frombuffer(counts, np.float32)
        vectors[k, np.frombuffer(grams, np.uint16)] = np.log1p(counts)
        sizes[k] = len(counts)
    del rows
    idf = (np.log((1 + len(vectors)) / (1 + np.count_nonzero(vectors, axis=0))) + 1).astype(np.float32)
    vectors *= idf
    vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    centroids, languages, cosines = [], [], []
    for lang in sorted(set(names)):
        own = vectors[bisect_left(names, lang):bisect_right(names, lang)]
        centres = clustered(own, CENTROIDS)
        centroids.append(centres)
        languages += [lang] * len(centres)
        cosines.append((own @ centres.T).max(axis=1))
    octave = np.floor(np.log2(sizes))
    levels, cosines = np.unique(octave), np.concatenate(cosines)
    usual = np.array([np.median(cosines[octave == k]) for k in levels])
    return LanguageModel(idf, np.vstack(centroids).astype(np.float32), languages, levels + 0.5, usual)


def predicted(text: Column, model: LanguageModel | None) -> Column:
    """A struct of ``lang_pred``, ``score`` (the cosine) and ``rejected`` for each text.

    Text that is null or has no letter gets ``und``, score 0, and is rejected;
    so does every text when there is no model.
    """
    @F.pandas_udf("struct<lang_pred:string,score:double,rejected:boolean>")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        lang, score, rejected = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        for start in range(0, len(texts), 512):
            found = {k: c for k, t in enumerate(texts[start:start + 512], start) if (c := gram_counts(t)) is not None}
            if found and model:
                at, counts = [*found], np.stack([*found.values()]).astype(np.float32)
                best, cosine = model.predict(counts)
                score[at] = cosine
                rejected[at] = cosine < model.lowest(np.count_nonzero(counts, axis=1))
                for k, b in zip(at, best):
                    lang[k] = model.languages[b]
        return pd.DataFrame({"lang_pred": lang, "score": score, "rejected": rejected})

    return nearest(text.cast("string"))


def held_out(doc_id: Column) -> Column:
    """A fixed third of the documents, kept out of the fit to measure accuracy on."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def fitted(docs: DataFrame) -> LanguageModel | None:
    """A model that learned from the documents with a language, but for those held out."""
    return fit(docs.where(~held_out(F.col("doc_id"))).select(
        "doc_id", F.col("text").cast("string"), F.col("lang").cast("string")))


def identified(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred``, ``score`` and ``rejected`` for every document.

    Repeated rows are predicted alike, and columns other than ``doc_id``,
    ``text`` and ``lang`` are ignored.
    """
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       predicted(F.col("text"), fitted(docs)).alias("found")).select("doc_id", "held_out", "found.*")


def in_known_languages(docs: DataFrame) -> DataFrame:
    """The documents whose language is recognised, with all their columns."""
    return docs.where(~predicted(F.col("text"), fitted(docs))["rejected"])


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document."""
    return identified(read_table(spark, root, "documents"))
