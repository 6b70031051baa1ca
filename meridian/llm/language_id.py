"""Language identification by prediction by partial matching over bytes.

For each language a byte context tree of a fixed depth is counted from labelled
texts. A byte seen after the longest context is coded there; otherwise an
escape, with a chance that grows with the variety seen after the context, leads
to the next shorter one, where the bytes already ruled out are left out. The
statistics are frozen after training, so the code length of every byte in
every context is a constant, and the trees are laid out as one table. A text's
code length in a language is an exact sum over all its bytes; the shortest
names the language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.samples import bounded_sample
from meridian.llm.storage import stored

SYMBOLS = 48              # letters a to z, anything else in ASCII, the commonest other bytes, the rest
DEPTH = 3                 # bytes of context
UNIT = 2048               # code lengths are stored in 1/2048 bit
TEXTS_PER_LANGUAGE = 2_000
PIECE_BYTES = 1 << 21
LETTER = re.compile(r"[^\W\d_]")


def _pieces(texts, symbols: np.ndarray) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Text numbers, their first positions and the context codes of a few texts at a time.

    A code joins a symbol with the ``DEPTH`` symbols before it; texts start after blanks.
    """
    def coded(numbers, parts):
        raw = np.frombuffer(b"".join(parts), np.uint8)
        s = symbols[raw].astype(np.int32)
        code = s[DEPTH:].copy()
        for back in range(1, DEPTH + 1):
            code += s[DEPTH - back:len(s) - back] * SYMBOLS**back
        lengths = np.array([len(p) for p in parts])
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        # The context bytes before each piece are no part of it.
        inside = np.ones(len(raw), bool)
        for k in range(DEPTH):
            inside[starts + k] = False
        return numbers, starts - DEPTH * np.arange(len(parts)), code[inside[DEPTH:]]

    numbers: list[int] = []
    parts: list[bytes] = []
    size = 0
    for i, text in enumerate(texts):
        data = b" " * DEPTH + (text or "").encode("utf-8", "replace")
        for at in range(0, len(data) - DEPTH, PIECE_BYTES):
            part = data[at:at + PIECE_BYTES + DEPTH]
            if size + len(part) > PIECE_BYTES and parts:
                yield coded(numbers, parts)
                numbers, parts, size = [], [], 0
            numbers.append(i)
            parts.append(part)
            size += len(part)
    if parts:
        yield coded(numbers, parts)


def _byte_symbols(common: list[int]) -> np.ndarray:
    symbols = np.zeros(256, np.uint8)
    symbols[65:91] = symbols[97:123] = np.arange(1, 27)
    symbols[128:] = SYMBOLS - 1
    symbols[common[:SYMBOLS - 28]] = np.arange(27, 27 + len(common[:SYMBOLS - 28]))
    return symbols


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits of every symbol after every context, from counts of shape ``(SYMBOLS,) * (DEPTH + 1)``."""
    chance = np.full(SYMBOLS, 1 / SYMBOLS)
    for depth in range(DEPTH + 1):
        seen = counts.sum(axis=tuple(range(DEPTH - depth))) if depth < DEPTH else counts
        total, variety = seen.sum(axis=-1, keepdims=True), (seen > 0).sum(axis=-1, keepdims=True)
        new = seen == 0
        left = (chance * new).sum(axis=-1, keepdims=True)
        whole = variety == SYMBOLS
        escape = np.where(whole, 0, variety / np.maximum(total + variety, 1))
        escape = np.where(total == 0, 1.0, escape)
        chance = np.where(new, escape * chance / np.maximum(left, 1e-300), (1 - escape) * seen / np.maximum(total, 1))
    return -np.log2(np.maximum(chance, 2.0**-31))


class LanguageModel:
    """Languages and their code lengths, one row for each context and byte."""

    def __init__(self, languages: list[str], symbols: np.ndarray, bits: np.ndarray):
        self.languages, self.symbols, self.bits = languages, symbols, bits

    def measure(self, texts) -> np.ndarray:
        """Bits of each text in each language."""
        total = np.zeros((len(texts), len(self.languages)))
        for numbers, starts, codes in _pieces(texts, self.symbols):
            np.add.at(total, numbers, np.add.reduceat(np.take(self.bits, codes, axis=0), starts, axis=0, dtype=np.int64))
        return total / UNIT


def fit_languages(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel | None:
    """Learn from ``text`` and ``lang``; rows where either is null are left out.

    At most about ``per_language`` texts of each language are used, chosen by
    a hash of the text. None if no row is left.
    """
    rows = labelled.where("text is not null and lang is not null and length(text) > 0").select("lang", "text")
    sample = stored(bounded_sample(rows, "text", per_language, "lang"), "languages")
    languages = sorted(r["lang"] for r in sample.select("lang").distinct().collect())
    if not languages:
        return None

    def bytes_seen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros(256, np.int64)
        for pdf in batches:
            for text in pdf["text"]:
                n += np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
        yield pd.DataFrame({"byte": np.arange(128, 256), "n": n[128:]})

    seen = (sample.select("text").mapInPandas(bytes_seen, "byte int, n long").groupBy("byte").agg(F.sum("n").alias("n"))
            .where("n > 0").orderBy(F.desc("n"), "byte").collect())
    symbols = _byte_symbols([r["byte"] for r in seen])

    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for lang, texts in pdf.groupby("lang")["text"]:
                for _, _, codes in _pieces(list(texts), symbols):
                    found, n = np.unique(codes, return_counts=True)
                    yield pd.DataFrame({"lang": lang, "code": found, "n": n})

    # At most one row for each language and table cell.
    counted = (sample.mapInPandas(contexts, "lang string, code int, n long").groupBy("lang", "code")
               .agg(F.sum("n").alias("n")).toArrow().to_pandas())
    bits = np.empty((SYMBOLS**(DEPTH + 1), len(languages)), np.uint16)
    for i, lang in enumerate(languages):
        own = counted[counted["lang"] == lang]
        counts = np.bincount(own["code"], own["n"], minlength=SYMBOLS**(DEPTH + 1))
        bits[:, i] = np.rint(code_lengths(counts.reshape((SYMBOLS,) * (DEPTH + 1))).ravel() * UNIT)
    return LanguageModel(languages, symbols, bits)


def predict_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` to every row of ``docs``.

    The score is the chance of the named language if all were equally likely
    before. Texts that are null or hold no letter get ``und`` and 0.0, and so
    do all texts without a model. Existing columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def named(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        m = shared.value
        for texts in batches:
            lettered = np.array([bool(t) and LETTER.search(t) is not None for t in texts], bool)
            if m is None or not lettered.any():
                yield pd.DataFrame({"lang": ["und"] * len(texts), "score": 0.0})
                continue
            bits = m.measure(texts)
            best = bits.argmin(axis=1)
            odds = np.exp2(-np.minimum(bits - bits.min(axis=1, keepdims=True), 1000)).sum(axis=1)
            yield pd.DataFrame({"lang": np.where(lettered, np.array(m.languages, object)[best], "und"),
                                "score": np.where(lettered, 1 / odds, 0.0)})

    return (docs.withColumn("_named", named("text")).withColumn("lang_pred", F.col("_named.lang"))
            .withColumn("lang_score", F.col("_named.score")).drop("_named"))
