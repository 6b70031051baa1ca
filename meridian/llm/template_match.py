"""Find benchmark items in texts, also with other numbers, names and units.

Texts and items are turned into templates: numbers, units after numbers and
names become typed placeholders, other words are lower-cased. Runs of template
tokens are hashed and joined with those of the items; runs with few literal
words are too general for that and keep their values. An item's runs are
counted together over neighbouring alignments, so that words put in or left out
don't part a copy. The replaced values must be consistent: runs with a value
that the item repeats and the text doesn't are left out. Runs that several items
have in common tell nothing. Enough of an item's other runs make a match.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.storage import stored
from meridian.llm.words import BASE, mixed, word_hashes

TOKEN = re.compile(r"[^\W\d_]+|\d+(?:[.,:]\d+)*|[.!?\n%$€£°]")
UNITS = set("mm cm m km inch inches ft feet yard yards mile miles mg g kg lb lbs oz pound pounds gram grams kilogram "
            "kilograms ton tons ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours "
            "day days week weeks month months year years dollar dollars euro euros cent cents degree degrees percent "
            "meter meters metre metres kilometer kilometers".split()) | set("%$€£°")
#: Words that are no names when capitalised; any other capitalised word counts as one, also where it opens a sentence.
PLAIN = set("a an the this that these those i you he she it we they me him her us them my your his its our their who whom "
            "whose what which when where why how if then so and or but nor as at by for from in into of on onto over to "
            "under until with without after before during since while because although though there here is are was were "
            "be been am do does did has have had can could will would shall should may might must not no yes each every "
            "all both some any many much more most few one two three four five six seven eight nine ten".split())
SIGNS = set("%$€£°")
GAP = re.compile(r"\s")
OPENING = re.compile(r"(?:^|[.!?\n])\W*\w")
WINDOW = 8                # template tokens in a run; a shorter item is one run
SHORTEST = 3              # items of one or two tokens stand in ordinary texts everywhere
COVERED = 0.5             # share of an item's runs that a text must hold
NAME_WORDS = 4            # words that one name may have
PART_CHARS = 500_000      # characters whose tokens are found at once
PIECE_TOKENS = 50_000     # tokens whose templates are held at once
FILTER_BITS = 24
LITERAL, NUMBER, UNIT, NAME, START = range(5)
PLACEHOLDERS = mixed(np.arange(5, dtype=np.uint64))


@lru_cache(1 << 16)
def _kind(token: str) -> tuple[int, str, bool]:
    """The kind of placeholder, the token in small letters, and whether it had capitals."""
    low = token.lower()
    if token in ".!?\n":
        return START, low, False
    if token[0].isdigit():
        return NUMBER, low, False
    return (UNIT if low in UNITS else NAME if low != token and low not in PLAIN else LITERAL), low, low != token


def templates(text: str | None, most: float) -> Iterator[tuple[list[str], list[int], list[int]]]:
    """The template of a text in pieces of about ``most`` tokens; no run is parted.

    A piece has words in small letters, the kinds of placeholder they stand
    for, and their places in the text.
    """
    words, kinds, places = [], [], []
    before, place, name = START, 0, 0
    for part in _parts(text or ""):
        for kind, low, capital in map(_kind, TOKEN.findall(part)):
            if kind == START:
                before = START
                continue
            if kind == UNIT and before != NUMBER and low not in SIGNS:
                kind = NAME if capital else LITERAL
            if kind == NAME and before == NAME and name < NAME_WORDS:
                words[-1] += "_" + low
                name += 1
            else:
                if len(words) > most:
                    yield words, kinds, places
                    words, kinds, places = (x[1 - WINDOW:] for x in (words, kinds, places))
                words.append(low)
                kinds.append(kind)
                places.append(place)
                name = 1
            before = kind
            place += 1
    yield words, kinds, places


def _parts(text: str) -> Iterator[str]:
    """A long text in parts that end at white space."""
    at = 0
    while len(text) - at > PART_CHARS:
        gap = GAP.search(text, at + PART_CHARS)
        if not gap:
            break
        yield text[at:gap.end()]
        at = gap.end()
    yield text[at:] if at else text


def runs(hashes: np.ndarray, kinds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` tokens, and which have enough literal words to stand for any values."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, bool)
    literal = np.cumsum(np.append(0, kinds == LITERAL))
    literal = literal[width:] - literal[:-width]
    general = (2 * literal >= width) & (literal >= SHORTEST)
    open_words = np.where(kinds == LITERAL, hashes, PLACEHOLDERS[kinds])
    total, exact = np.full(n, width, np.uint64), np.full(n, width, np.uint64)
    for i in range(width):
        total = total * np.uint64(BASE) + open_words[i:n + i]
        exact = exact * np.uint64(BASE) + hashes[i:n + i]
    return mixed(np.where(general, total, exact)), general


def _hashed(pieces: list[tuple]) -> Iterator[tuple]:
    """Pieces of templates with the hashes of their words."""
    for (words, kinds, places), hashes in zip(pieces, word_hashes([" ".join(p[0]) for p in pieces])):
        yield words, np.array(kinds, np.int64), places, hashes


def _whole(texts) -> Iterator[tuple]:
    return _hashed([next(templates(t, math.inf)) for t in texts])


def _slots(words: list[str], kinds: np.ndarray, at: int, width: int) -> list[str]:
    """The values behind the placeholders of a run, empty for literal words."""
    return [w if k else "" for w, k in zip(words[at:at + width], kinds[at:at + width].tolist())]


def _item_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The distinct runs of each item, those that keep their values only if there are no others.

    A run also has the keys it gets in texts that write the first words of
    sentences, or all words, in small letters.
    """
    for pdf in batches:
        out = set()
        texts = pdf["text"].fillna("")
        small = texts.map(lambda t: OPENING.sub(lambda m: m[0].lower(), t))
        for item, first, *others in zip(pdf["item_id"], *map(_whole, (texts, small, texts.str.lower()))):
            found = {}
            for words, kinds, places, hashes in (first, *others):
                width = min(WINDOW, len(words))
                if width < SHORTEST:
                    continue
                keys, general = runs(hashes, kinds, width)
                made = [(places[i], int(keys[i].view(np.int64)), width, tuple(_slots(words, kinds, i, width)))
                        for i in np.flatnonzero(general if general.any() else ~general).tolist()]
                if words is first[0]:
                    for run in made:
                        found.setdefault(run[1:], run[0])
                    kept = set(found.values())
                    length = places[-1] + 1
                if found:
                    out |= {(item, key, at, width, length, slots) for at, key, width, slots in made if at in kept}
        yield pd.DataFrame(list(out), columns=["item_id", "key", "item_at", "width", "length", "item_slots"])


def _text_rows(wanted):
    """Runs of each text that pass a filter of fixed size, with their values."""
    def hits(pieces: list[tuple]) -> pd.DataFrame:
        bits, widths = wanted.value
        out = []
        for (row, _), (words, kinds, places, hashes) in zip(pieces, _hashed([p for _, p in pieces])):
            for width in widths:
                keys, _ = runs(hashes, kinds, width)
                slot = keys & np.uint64((1 << FILTER_BITS) - 1)
                hit = (bits[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1
                out += [(row, int(keys[i].view(np.int64)), places[i], _slots(words, kinds, i, width))
                        for i in np.flatnonzero(hit).tolist()]
        return pd.DataFrame(out, columns=["row", "key", "at", "slots"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Templates take many times the memory of their texts, so only a few are held at once.
        held, size = [], 0
        for pdf in batches:
            for row, text in zip(pdf["row"], pdf["text"]):
                for piece in templates(text, PIECE_TOKENS):
                    held.append((row, piece))
                    size += len(piece[0])
                    if size >= PIECE_TOKENS:
                        yield hits(held)
                        held, size = [], 0
        yield hits(held)
    return run


def telling_runs(known: DataFrame) -> DataFrame:
    """The runs by which items are known, with ``runs``, their number, and ``shared``.

    Runs that differing items have in common, such as a usual opening, say
    nothing about an item and are left out. An item without any run of its own
    keeps all (``shared``), and must then be found as a whole. Items that
    differ in values only don't count as differing.
    """
    item = known.groupBy("item_id").agg(F.xxhash64(F.array_sort(F.collect_set("key"))).alias("sort"))
    spread = known.join(item, "item_id").groupBy("key").agg((F.min("sort") != F.max("sort")).alias("spread"))
    places = known.join(spread, "key").groupBy("item_id", "item_at").agg(F.max("spread").alias("shared"))
    kept = places.groupBy("item_id").agg(F.count_if(~F.col("shared")).alias("own"), F.count("*").alias("all"))
    told = places.join(kept, "item_id").where(~F.col("shared") | (F.col("own") == 0))
    return known.join(told.select("item_id", "item_at", "shared", F.when(F.col("shared"), F.col("all"))
                                  .otherwise(F.col("own")).cast("int").alias("runs")), ["item_id", "item_at"])


def consistent_runs(hits) -> tuple[int, bool]:
    """Number of an item's runs that a text holds with consistent values, and whether no value differs.

    A hit has the place of a run in the text and in the item and the values of
    both. The alignment with most runs comes first, others fill its gaps.
    """
    sizes = Counter(h["at"] - h["item_at"] for h in hits)
    taken, in_text, in_item = [], set(), set()
    for h in sorted(hits, key=lambda h: (-sizes[h["at"] - h["item_at"]], h["at"] - h["item_at"], h["at"])):
        if h["at"] not in in_text and h["item_at"] not in in_item:
            in_text.add(h["at"])
            in_item.add(h["item_at"])
            taken.append([(a, b) for a, b in zip(h["item_slots"], h["slots"]) if a])
    given = defaultdict(set)
    for a, b in (pair for pairs in taken for pair in pairs):
        given[a].add(b)
    kept = [pairs for pairs in taken if all(len(given[a]) == 1 for a, _ in pairs)]
    return len(kept), all(b == {a} for a, b in given.items())


def match_templates(docs: DataFrame, items: DataFrame, covered: float = COVERED) -> DataFrame:
    """Pairs of texts and benchmark items that match.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``. Returns ``doc_id``, ``row_key`` (hash of id and text, as texts
    may share an id), ``item_id``, ``covered`` (share of the item's telling runs
    found close together with consistent values) and ``exact`` (no value differs).
    Null and empty texts match nothing, nor do items of fewer than ``SHORTEST``
    tokens. Repeated rows give one result.
    """
    @F.pandas_udf("n int, exact boolean")
    def judged(found: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([consistent_runs(hits) for hits in found], columns=["n", "exact"])

    spark = docs.sparkSession
    known = stored(items.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
                   .mapInPandas(_item_rows, "item_id long, key long, item_at int, width int, length int, "
                                            "item_slots array<string>"), "item_runs")
    known = stored(telling_runs(known), "telling_runs")
    # One bit per possible slot: the filter never grows with the benchmark.
    slots = known.select(F.expr(f"cast(key & {(1 << FILTER_BITS) - 1} as int)").alias("slot")).distinct().toArrow()
    bits = np.zeros(1 << FILTER_BITS, np.uint8)
    bits[slots["slot"].to_numpy()] = 1
    widths = sorted(r[0] for r in known.select("width").distinct().collect())
    wanted = spark.sparkContext.broadcast((np.packbits(bits, bitorder="little"), widths))

    keyed = docs.select(F.xxhash64(F.col("doc_id").cast("long"), "text").alias("row"), "text")
    hits = keyed.mapInPandas(_text_rows(wanted), "row long, key long, at int, slots array<string>").dropDuplicates(
        ["row", "at", "key"])
    # Alignments up to half an item's length apart share a band, whole copies one after the other don't.
    reach = F.greatest(F.lit(1), F.floor(F.col("length") / 2))
    band = F.floor((F.col("at") - F.col("item_at")) / reach)
    aligned = hits.join(known.drop("width"), "key").withColumn("band", F.explode(F.array(band, band - 1)))
    # An item has few runs, so the hits gathered for one band are bounded.
    found = aligned.groupBy("row", "item_id", "band").agg(
        F.max("runs").alias("runs"), F.max("shared").alias("shared"), F.collect_list(F.struct("at", "item_at", "item_slots", "slots")).alias("hits"))
    needed = F.greatest(F.lit(1), F.col("runs") * F.when(F.col("shared"), 1.0).otherwise(covered))
    matches = (found.where(F.size(F.array_distinct(F.col("hits.item_at"))) >= needed)
               .select("row", "item_id", "runs", needed.alias("needed"), judged("hits").alias("judged"))
               .where("judged.n >= needed")
               .groupBy("row", "item_id").agg(F.max(F.col("judged.n") / F.col("runs")).alias("covered"),
                                              F.max("judged.exact").alias("exact")))
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                      F.xxhash64(F.col("doc_id").cast("long"), "text").alias("row")).distinct()
    return ids.join(matches, "row").select("doc_id", F.col("row").alias("row_key"), "item_id", "covered", "exact")
