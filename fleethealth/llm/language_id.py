"""Language identification with one character language model per language.

The models are interpolated Kneser-Ney trigram models over letters, with every
run of other characters as one word border. A text's language is the one whose
model needs the fewest nats per character; a text that even the best model
finds nearly as odd as noise is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

#: Letters map to 255 classes by code point, so each Latin-1 letter has its own and a
#: language has at most 2**24 distinct trigrams, which bounds the size of its model.
CLASSES = 255
UNDETERMINED = "und"
SLICE_ROWS, SLICE_BYTES = 2000, 4 << 20


def class_table() -> np.ndarray:
    """Letter class of each code point of the basic plane; 0 for anything but a letter."""
    letters = [chr(i) for i in range(1 << 16)]
    return np.array([1 + ord(c.lower()[0]) % CLASSES if c.isalpha() else 0 for c in letters], np.uint32)


def slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with few enough rows and bytes for work on whole arrays."""
    sizes = np.array([len(x) for x in batch.column(column).cast(pa.binary()).fill_null(b"").to_pylist()], np.int64)
    first, held = 0, 0
    for i, n in enumerate(sizes):
        if i > first and (held + n > SLICE_BYTES or i - first >= SLICE_ROWS):
            yield batch.slice(first, i - first)
            first, held = i, 0
        held += n
    yield batch.slice(first)


def trigrams(texts: list[str | None], table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed trigram ending at each character, its text's index, and letters per text."""
    texts = [t or "" for t in texts]
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = table[np.minimum(points, 0xFFFF)]
    for point in np.unique(points[points > 0xFFFF]):
        if chr(point).isalpha():
            kinds[points == point] = 1 + int(point) % CLASSES
    rows = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in texts])
    letters = np.bincount(rows[kinds > 0], minlength=len(texts))
    same = np.zeros(len(kinds), bool)
    same[1:] = rows[1:] == rows[:-1]
    last = np.zeros_like(kinds)
    last[1:] = kinds[:-1]
    keep = (kinds > 0) | ((last > 0) & same)
    kinds, rows = kinds[keep], rows[keep]
    codes = kinds.copy()
    for back in (1, 2):
        codes[back:] |= np.where(rows[back:] == rows[:-back], kinds[:-back], 0) << np.uint32(8 * back)
    return codes, rows, letters


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sorted keys with their summed values."""
    found, place = np.unique(keys, return_inverse=True)
    return found, np.bincount(place, values, len(found))


def looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Values of the wanted keys by binary search in the sorted keys; 0 where absent."""
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[place] == wanted, values[place], 0)


@dataclass
class CharacterModel:
    """Interpolated Kneser-Ney model in sorted arrays of packed characters and counts."""

    levels: list[tuple]  # per order, longest first: grams, counts, contexts, totals, types, discount

    @classmethod
    def learned(cls, codes: np.ndarray, counts: np.ndarray) -> CharacterModel:
        levels = []
        for order in (3, 2, 1):
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            contexts, totals = summed(codes >> 8, counts)
            levels.append((codes, counts.astype(float), contexts, totals, summed(codes >> 8, np.ones(len(codes)))[1], discount))
            # Shorter grams count the distinct characters seen before them, not occurrences.
            codes, counts = summed(codes & ((1 << 8 * (order - 1)) - 1), np.ones(len(codes)))
        return cls(levels)

    def surprise(self, codes: np.ndarray) -> np.ndarray:
        """Negative log probability of each trigram's last character after the first two."""
        chance = np.full(len(codes), 1 / (CLASSES + 1))
        for order, (grams, counts, contexts, totals, types, discount) in zip((1, 2, 3), self.levels[::-1]):
            own = codes & ((1 << 8 * order) - 1)
            total, kinds = looked_up(contexts, totals, own >> 8), looked_up(contexts, types, own >> 8)
            seen = np.maximum(looked_up(grams, counts, own) - discount, 0)
            chance = np.where(total > 0, (seen + discount * kinds * chance) / np.maximum(total, 1), chance)
        return -np.log(chance)


@dataclass
class LanguageModels:
    languages: list[str]
    models: list[CharacterModel]
    limits: np.ndarray | None = None

    def scored(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Language, confidence, nats per character, letters and acceptance of (doc_id, text) rows."""
        table = class_table()
        place = np.zeros(1 << 24, np.int32)
        for batch in batches:
            for part in slices(batch, 1):
                codes, rows, letters = trigrams(part.column(1).to_pylist(), table)
                seen = np.zeros(1 << 24, bool)
                seen[codes] = True
                distinct = np.flatnonzero(seen)
                place[distinct] = np.arange(len(distinct))
                where, length = place[codes], np.maximum(np.bincount(rows, minlength=len(part)), 1)
                costs = np.array([np.bincount(rows, m.surprise(distinct)[where], len(part)) / length for m in self.models]).reshape(-1, len(part))
                yield self.decided(part.column(0), costs, letters, length)

    def decided(self, keys: pa.Array, costs: np.ndarray, letters: np.ndarray, length: np.ndarray) -> pa.RecordBatch:
        n, known = len(keys), (letters > 0) & bool(self.models)
        if self.models:
            best = costs.argmin(0)
            cost = costs[best, np.arange(n)]
            score = 1 / np.exp((cost - costs) * np.sqrt(length)).sum(0)
            names = np.array(self.languages, object)[best]
            accepted = known if self.limits is None else known & (cost <= self.limits[best])
        else:
            cost, score, names, accepted = np.zeros(n), np.zeros(n), np.full(n, UNDETERMINED, object), known
        return pa.RecordBatch.from_arrays(
            [keys, pa.array(np.where(known, names, UNDETERMINED), pa.string()), pa.array(np.where(known, score, 0.0)),
             pa.array(cost), pa.array(letters.astype(np.int64)), pa.array(accepted)],
            ["doc_id", "lang_pred", "score", "nats", "letters", "accepted"])


SCORED = "doc_id long, lang_pred string, score double, nats double, letters long, accepted boolean"


def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts per language of (lang, text) rows, one row for each task, language and trigram."""
    table, totals = class_table(), {}
    for batch in batches:
        for part in slices(batch, 1):
            codes, rows, _ = trigrams(part.column(1).to_pylist(), table)
            names = part.column(0).dictionary_encode()
            own = names.indices.to_numpy(zero_copy_only=False)[rows]
            for i, name in enumerate(names.dictionary.to_pylist()):
                found, counts = np.unique(codes[own == i], return_counts=True)
                before = totals.get(name, (found[:0], counts[:0]))
                totals[name] = summed(np.concatenate([before[0], found]), np.concatenate([before[1], counts]))
    for name, (codes, counts) in totals.items():
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(codes), pa.string()), pa.array(codes.astype(np.int64)),
                                          pa.array(counts.astype(np.int64))], ["lang", "code", "n"])


def learn_languages(docs: DataFrame, lang: str = "lang", text: str = "text") -> LanguageModels:
    """Models of all languages that label rows of ``docs``, from every labelled text.

    Counting and calibration run over all rows; the driver gets the summed
    counts, at most 2**24 a language. A language accepts up to the midpoint
    between its own texts' 99.9th percentile and a model that knows nothing.
    Rows with a null language or text teach nothing; without any, all texts
    are undetermined.
    """
    known = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    counts = known.mapInArrow(counted, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n")).toArrow()
    names = np.array(counts["lang"].to_pylist(), object)
    codes, n = counts["code"].to_numpy(), counts["n"].to_numpy()
    languages = sorted(set(names))
    models = []
    for language in languages:
        own = names == language
        order = np.argsort(codes[own])
        models.append(CharacterModel.learned(codes[own][order], n[own][order]))
    found = LanguageModels(languages, models)
    own = known.select("lang", "text").mapInArrow(found.scored, SCORED.replace("doc_id long", "doc_id string"))
    worst = {r[0]: r[1] for r in own.where("letters > 0 and doc_id = lang_pred").groupBy("doc_id").agg(F.percentile_approx("nats", 0.999)).collect()}
    noise = np.log(CLASSES + 1)
    found.limits = np.array([(worst.get(name, noise) + noise) / 2 for name in languages])
    return found


def identify(docs: DataFrame, models: LanguageModels, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1), ``nats``, ``letters``, ``accepted`` per row.

    A null text or one without a letter is ``und`` with score 0 and is not
    accepted. Equal costs go to the language that sorts first. Only the text is
    looked at; other columns aren't read.
    """
    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(models.scored, SCORED)


def accepts(models: LanguageModels):
    """A column function: whether any language accepts a text."""
    @F.pandas_udf(BooleanType())
    def accepted(texts: pd.Series) -> pd.Series:
        batch = pa.RecordBatch.from_arrays([pa.nulls(len(texts), pa.int64()), pa.array(texts, pa.string())], ["doc_id", "text"])
        return pd.concat([part.column(5).to_pandas() for part in models.scored(iter([batch]))], ignore_index=True)
    return accepted
