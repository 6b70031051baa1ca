"""Fill-in-the-middle training texts by rotating blocks of the text in place.

A text is cut into a prefix, a middle and a suffix. The sentinels are put into
its buffer where it was cut, and the marked blocks then change places by
rotations, each made of three reversals. The inverse rotations restore the text exactly.

The units between which cuts may fall are runs of ASCII letters and all other
single characters. Buffers hold UTF-8, and cuts are found for all bytes at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN_SHARE = 10          # of 100 texts, those left as they are
SUFFIX_FIRST_SHARE = 20   # of 100 other texts, those that begin with the suffix

_BYTES = np.arange(256)
IS_LETTER = ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) & (_BYTES < 128)
STARTS_CHARACTER = (_BYTES & 0xC0) != 0x80


def unit_starts(data: bytes | bytearray) -> np.ndarray:
    """Byte positions at which the units of a UTF-8 text start."""
    raw = np.frombuffer(data, np.uint8)
    letter = IS_LETTER[raw]
    inside = letter.copy()
    inside[:1] = False
    inside[1:] &= letter[:-1]
    return np.flatnonzero(STARTS_CHARACTER[raw] & ~inside)


def rotate(buffer: bytearray, start: int, middle: int, end: int) -> None:
    """Exchange the neighbouring blocks ``start:middle`` and ``middle:end`` by three reversals."""
    for first, last in ((start, middle), (middle, end), (start, end)):
        buffer[first:last] = buffer[first:last][::-1]


def rearranged(text: bytes, first: int, second: int, form: str) -> bytes:
    """The text cut at two byte positions, as prefix, suffix, middle (``psm``) or suffix, prefix, middle (``spm``)."""
    buffer = bytearray(text)
    buffer[second:second] = SUFFIX
    buffer[first:first] = MIDDLE
    buffer[0:0] = PREFIX
    middle = first + len(PREFIX)
    suffix = second + len(PREFIX) + len(MIDDLE)
    rotate(buffer, middle if form == "psm" else 0, suffix, len(buffer))
    return bytes(buffer)


def restored(output: bytes, form: str) -> bytes:
    """The text that ``rearranged`` was given."""
    if form == "plain":
        return output
    buffer = bytearray(output)
    # The exchanged block went to the front of the rotated part; its end is where the other one begins.
    start, after = (buffer.find(SUFFIX), MIDDLE) if form == "psm" else (0, PREFIX)
    rotate(buffer, start, buffer.find(after, start), len(buffer))
    for sentinel in (PREFIX, MIDDLE, SUFFIX):
        at = buffer.find(sentinel)
        del buffer[at:at + len(sentinel)]
    return bytes(buffer)


def _transformed(text: pd.Series, h1: pd.Series, h2: pd.Series, form: pd.Series) -> pd.DataFrame:
    rows = []
    for data, a, b, wanted in zip(text, h1, h2, form):
        starts = unit_starts(data)
        n = len(starts)
        if wanted == "plain" or not n or any(s in data for s in (PREFIX, SUFFIX, MIDDLE)):
            rows.append((n, "plain", None, None, data))
            continue
        places = np.append(starts, len(data))
        first, second = sorted((int(places[a % (n + 1)]), int(places[b % (n + 1)])))
        characters = STARTS_CHARACTER[np.frombuffer(data, np.uint8)[:second]]
        before = int(np.count_nonzero(characters[:first]))
        rows.append((n, wanted, before, int(np.count_nonzero(characters)) - before,
                     rearranged(data, first, second, wanted)))
    found = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
    return found.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})


def _restored(output: pd.Series, form: pd.Series) -> pd.Series:
    return pd.Series([restored(o, f) for o, f in zip(output, form)], dtype=object)


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Add ``fim_text``, ``fim_form``, ``fim_units``, ``prefix_chars`` and ``middle_chars`` to every row.

    Cuts and forms come from a hash of ``seed`` and ``doc_id``, so reruns agree
    and rows of one id are cut alike; a null id counts as an empty one. A null
    text is an empty one. Texts that are empty or hold a sentinel stay plain,
    as do ``PLAIN_SHARE`` of 100 others; their character counts are null.
    Existing columns of these names are replaced.
    """
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    h1, h2, h3, h4 = (F.conv(F.substring(key, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4))
    form = (F.when(h3 % 100 >= 100 - PLAIN_SHARE, "plain").when(h4 % 100 < SUFFIX_FIRST_SHARE, "spm").otherwise("psm"))
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    transformed = F.pandas_udf(_transformed, "n long, form string, prefix_chars long, middle_chars long, output binary")
    made = docs.withColumn("_fim", transformed(text, h1, h2, form))
    return made.withColumns({
        "fim_text": F.col("_fim.output").cast("string"), "fim_form": F.col("_fim.form"), "fim_units": F.col("_fim.n"),
        "prefix_chars": F.col("_fim.prefix_chars"), "middle_chars": F.col("_fim.middle_chars")}).drop("_fim")


def original_text(output: str = "fim_text", form: str = "fim_form") -> Column:
    """The text from which ``fill_in_middle`` made a row."""
    return F.pandas_udf(_restored, "binary")(F.col(output).cast("binary"), F.col(form)).cast("string")
