"""Exact Jaccard join of texts by word shingles, and the groups that its links form.

Two texts link when their sets of word shingles have a Jaccard similarity of at
least the threshold. The join is exact and skips work by the relations between
sets:

* Equal sets are one class and take part once.
* Most list entries meet no set of similar size. Entries travel packed, and
  only those that do meet one go on.
* Similar sets share answers. Sets that agree on hashed minima are compared
  with a leader or two; sets connected by such links form one star, and from
  then on a list that holds only members of that star is skipped as a whole,
  since its pairs can add nothing to the group that is already connected.
* Lists are skipped by position. Every set's shingles stand in one global
  order, rare ones first, and only the first quarter (for 0.75) enters the
  lists, because two linked sets must meet there. The positions at which two
  sets meet, and how often they do, bound their overlap; so does a bitmap that
  travels with every entry, since sets differ at least where their bitmaps do.
  Pairs whose bound is too low are dropped without reading the sets.

What is left is compared on the whole sets. Classes are named by a 64-bit
hash of the set together with its size; two different sets of the same size share a name with a
chance below one in 100,000 for fifteen million texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meridian.llm.components import connected_components
from meridian.llm.storage import stored
from meridian.llm.words import mixed, shingles, word_hashes

BANDS = 8
LEADERS = 2
BLOCK_SHINGLES = 4_000_000
MAX_FREQUENT = 2_000_000
FILTER_BITS = 26
ENTRY = np.dtype([("token", np.uint64), ("class", np.int64), ("n", np.int32), ("pos", np.int32)])
BITMAP_BITS = (128, 1024)  # least and most in the bitmap that travels with every list entry
SHORT_LIST = 48           # lists up to this length are compared together
WIDE_BITS = (4096, 65536)     # compared once for each pair, before any text moves


def _band_keys(tokens: np.ndarray) -> np.ndarray:
    """Up to ``BANDS`` keys, each from the least shingles of two slices of the hash range."""
    edges = (np.arange(2 * BANDS, dtype=np.uint64) << np.uint64(60))
    at = np.searchsorted(tokens, edges)
    following = np.append(at[1:], len(tokens))
    full = np.flatnonzero((at[0::2] < following[0::2]) & (at[1::2] < following[1::2]))
    return (tokens[at[0::2][full]] * np.uint64(3) + tokens[at[1::2][full]] * np.uint64(5)
            + full.astype(np.uint64))


def _set_name(tokens: np.ndarray) -> np.int64:
    """A hash of the whole set; 0 for the empty one."""
    if not len(tokens):
        return np.int64(0)
    return mixed(np.array([mixed(tokens).sum(dtype=np.uint64) + np.uint64(len(tokens))])).view(np.int64)[0]


def _bitmap(tokens: np.ndarray, bits: tuple[int, int] = BITMAP_BITS) -> bytes:
    """Whether an odd number of shingles falls on each bit; one more or less changes one bit.

    There is at least one bit for a shingle, within the least and most of ``bits``.
    """
    width = min(bits[1], max(bits[0], 1 << len(tokens).bit_length()))
    odd = np.bincount((tokens % np.uint64(width)).view(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _profiles(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for words in word_hashes(pdf["text"]):
                tokens = shingles(words, width)
                rows.append((len(tokens), _set_name(tokens), _bitmap(tokens), _band_keys(tokens).view(np.int64)))
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "row_key": pdf["row_key"],
                                "n": [r[0] for r in rows], "class": [r[1] for r in rows],
                                "bits": [r[2] for r in rows], "bands": [r[3] for r in rows]})
    return run


def _repeats(width: int):
    """Shingles that occur in at least two texts of a block of the input, with their counts there."""
    def counted(parts: list[np.ndarray]) -> pd.DataFrame:
        tokens, counts = np.unique(np.concatenate(parts), return_counts=True)
        keep = counts > 1
        return pd.DataFrame({"token": tokens[keep].view(np.int64), "n": counts[keep]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts: list[np.ndarray] = []
        size = 0
        for pdf in batches:
            for words in word_hashes(pdf["text"]):
                parts.append(shingles(words, width))
                size += len(parts[-1])
                if size >= BLOCK_SHINGLES:
                    yield counted(parts)
                    parts, size = [], 0
        if parts:
            yield counted(parts)
    return run


def frequent_shingles(texts: DataFrame, width: int, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of many texts and their ranks, the commonest last.

    The least count grows with the number of shingles, so there are never more
    than ``MAX_FREQUENT``. They only set the order of the lists; any order
    gives the same links.
    """
    least = max(8, -(-total // MAX_FREQUENT))
    found = (texts.select("text").mapInPandas(_repeats(width), "token long, n long")
             .groupBy("token").agg(F.sum("n").alias("n")).where(F.col("n") >= least).toArrow())
    tokens = found["token"].to_numpy().view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], found["n"].to_numpy()[order]


def _first_shingles(tokens: np.ndarray, threshold: float, frequent) -> np.ndarray:
    """The first shingles of a set in the global order; linked sets share one of them."""
    common, counts = frequent
    n = len(tokens)
    if len(common) and n:
        at = np.minimum(np.searchsorted(common, tokens), len(common) - 1)
        rank = np.where(common[at] == tokens, counts[at], 0)
        tokens = tokens[np.argsort(rank, kind="stable")]
    return tokens[:n - int(np.ceil(threshold * n - 1e-9)) + 1] if n else tokens


def _packed_entries(width: int, threshold: float, frequent, buckets: int):
    """List entries, many to a row, dealt into buckets of lists; equal sets of a task give theirs once."""
    def dealt(parts: list[np.ndarray]) -> pd.DataFrame:
        entries = np.concatenate(parts)
        bucket = (entries["token"] % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        filled, starts = np.unique(bucket[order], return_index=True)
        return pd.DataFrame({"bucket": filled, "entries": [
            e.tobytes() for e in np.split(entries[order], starts[1:])]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        parts: list[np.ndarray] = []
        size = 0
        for pdf in batches:
            for words in word_hashes(pdf["text"]):
                tokens = shingles(words, width)
                name = int(_set_name(tokens))
                if name in seen or not len(tokens):
                    continue
                seen.add(name)
                first = _first_shingles(tokens, threshold, frequent.value)
                entries = np.empty(len(first), ENTRY)
                entries["token"], entries["class"], entries["n"] = first, name, len(tokens)
                entries["pos"] = np.arange(len(first))
                parts.append(entries)
                size += len(entries)
                if size >= BLOCK_SHINGLES:
                    yield dealt(parts)
                    parts, size = [], 0
        if parts:
            yield dealt(parts)
    return run


def _meeting_entries(threshold: float):
    """The entries of a bucket that share a list with another set of similar size."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        entries = np.frombuffer(b"".join(pdf["entries"]), ENTRY)
        entries = entries[np.lexsort((entries["class"], entries["n"], entries["token"]))]
        new = np.ones(len(entries), bool)
        new[1:] = (entries["token"][1:] != entries["token"][:-1]) | (entries["class"][1:] != entries["class"][:-1])
        entries = entries[new]
        token, n = entries["token"], entries["n"]
        # Sorted by size, so a set whose neighbours aren't similar in size has no similar one at all.
        near = (token[1:] == token[:-1]) & (n[:-1] >= threshold * n[1:] - 1e-9)
        entries = entries[np.append(near, False) | np.insert(near, 0, False)]
        return pd.DataFrame({"token": entries["token"].view(np.int64) if len(entries) else np.empty(0, np.int64),
                             **{c: entries[c] for c in ("class", "n", "pos")}})
    return run


def _folded(bitmaps: np.ndarray) -> list[np.ndarray]:
    """Bitmaps of ascending width as one matrix for each row's width, with that row and all later ones.

    Folding a bitmap in half by exclusive or gives the narrower bitmap of the same set.
    """
    sizes = np.array([len(b) for b in bitmaps])
    rows: list[np.ndarray] = [np.empty(0)] * len(bitmaps)
    matrix, first = np.empty((0, 0), np.uint64), len(bitmaps)
    for size in np.unique(sizes)[::-1]:
        while len(matrix) and matrix.shape[1] * 8 > size:
            matrix = matrix[:, :matrix.shape[1] // 2] ^ matrix[:, matrix.shape[1] // 2:]
        start = int(np.searchsorted(sizes, size))
        own = np.frombuffer(b"".join(bitmaps[start:first]), np.uint64).reshape(-1, size // 8)
        matrix = np.concatenate([own, matrix]) if len(matrix) else own
        for i in range(start, first):
            rows[i] = matrix[i - start:]
        first = start
    return rows


def _all_folds(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps folded 0, 1, ... times, each padded to the widest, and how often each can be halved."""
    words = np.array([len(b) // 8 for b in bitmaps])
    halvings = np.log2(words).round().astype(int)
    folds = np.zeros((halvings.max() - halvings.min() + 1, len(words), words.max()), np.uint64)
    for size in np.unique(words):
        at = np.flatnonzero(words == size)
        matrix = np.frombuffer(b"".join(bitmaps[at]), np.uint64).reshape(-1, size)
        for fold in folds:
            fold[at, :matrix.shape[1]] = matrix
            if matrix.shape[1] == 1:
                break
            matrix = matrix[:, :matrix.shape[1] // 2] ^ matrix[:, matrix.shape[1] // 2:]
    return folds, halvings


def _meetings(threshold: float, best: bool):
    """Pairs of sets of different stars that meet in a list and may still overlap enough.

    With ``best``, only the likeliest pair of any two stars in each list.
    """
    share = threshold / (1 + threshold)

    def of_short_lists(token, cls, star, n, pos, bits) -> Iterator[tuple]:
        """Pairs of many lists at once: every entry with the next one of its list, then the one after, and so on."""
        folds, halvings = _all_folds(bits)
        largest = np.floor(n / threshold + 1e-9)
        i = np.flatnonzero(pos < n - np.ceil(2 * share * n - 1e-6) + 1)
        for step in range(1, SHORT_LIST):
            i = i[i + step < len(token)]
            i = i[(token[i + step] == token[i]) & (n[i + step] <= largest[i])]
            if not len(i):
                break
            j = i + step
            bound = np.minimum(pos[i], pos[j]) + 1 + np.minimum(n[i] - pos[i] - 1, n[j] - pos[j] - 1)
            ok = (star[j] != star[i]) & (bound + 1e-6 >= share * (n[i] + n[j]))
            a, b = i[ok], j[ok]
            apart = np.bitwise_count(folds[0, a] ^ folds[halvings[b] - halvings[a], b]).sum(axis=1, dtype=np.int32)
            likely = (1 - apart / (n[a] + n[b])) / 2
            ok = likely + 1e-9 >= share
            a, b = a[ok], b[ok]
            if len(a):
                yield (cls[a], cls[b], n[a], n[b], pos[a], pos[b], np.minimum(star[a], star[b]),
                       np.maximum(star[a], star[b]), likely[ok], token[a])

    def of_long_list(token, cls, star, n, pos, bits) -> Iterator[tuple]:
        # The smaller set of a pair must meet the other in a still shorter part.
        short = n - np.ceil(2 * share * n - 1e-6) + 1
        # Sorted by size: partners of a set end where sizes exceed n / threshold.
        last = np.searchsorted(n, np.floor(n / threshold + 1e-9), side="right")
        folded = _folded(bits)
        for i in np.flatnonzero(pos < short):
            j = slice(i + 1, last[i])
            bound = (np.minimum(pos[i], pos[j]) + 1 + np.minimum(n[i] - pos[i] - 1, n[j] - pos[j] - 1))
            ok = (star[j] != star[i]) & (bound + 1e-6 >= share * (n[i] + n[j]))
            k = np.flatnonzero(ok) + i + 1
            if len(k):
                apart = np.bitwise_count(folded[i][k - i] ^ folded[i][0]).sum(axis=1, dtype=np.int32)
                likely = (1 - apart / (n[i] + n[k])) / 2
                k, likely = k[likely + 1e-9 >= share], likely[likely + 1e-9 >= share]
            if len(k):
                yield (np.full(len(k), cls[i]), cls[k], np.full(len(k), n[i]), n[k], np.full(len(k), pos[i]), pos[k],
                       np.minimum(star[k], star[i]), np.maximum(star[k], star[i]), likely, token[k])

    def likeliest(found: list[tuple]) -> tuple:
        cols = [np.concatenate(x) for x in zip(*found)]
        order = np.lexsort((cols[1], cols[0], -cols[8], cols[7], cols[6], cols[9]))
        first = np.insert(np.any([c[order][1:] != c[order][:-1] for c in (cols[6], cols[7], cols[9])], axis=0), 0, True)
        return tuple(c[order[first]] for c in cols)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        out: list[tuple] = []
        size = 0

        def told():
            a, b, na, nb, pa, pb = (np.concatenate(x) for x in list(zip(*out))[:6])
            swap = a > b
            return pd.DataFrame({"a": np.where(swap, b, a), "b": np.where(swap, a, b),
                                 "na": np.where(swap, nb, na), "nb": np.where(swap, na, nb),
                                 "pa": np.where(swap, pb, pa), "pb": np.where(swap, pa, pb)})

        def lists(cols, upto):
            nonlocal size
            token = cols[0][:upto]
            starts = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1]]))
            ends = np.append(starts[1:], upto)
            many = ends - starts > 1
            if not many.any():
                return
            star = cols[2][:upto]
            mixed_lists = np.minimum.reduceat(star, starts) != np.maximum.reduceat(star, starts)
            is_open, short = many & mixed_lists, ends - starts <= SHORT_LIST
            together = np.flatnonzero(np.repeat(is_open & short, ends - starts))
            found_in = [of_short_lists(*(c[together] for c in cols))] if len(together) else []
            found_in += [of_long_list(*(c[s:e] for c in cols)) for s, e in zip(starts[is_open & ~short], ends[is_open & ~short])]
            for of_list in found_in:
                if best:
                    # Bounded by the pairs of stars, after every few sets.
                    held: list[tuple] = []
                    for found in of_list:
                        held.append(found)
                        if sum(len(f[0]) for f in held[1:]) > 200_000:
                            held = [likeliest(held)]
                    of_list = iter([likeliest(held)] if held else [])
                for found in of_list:
                    out.append(found)
                    size += len(found[0])
                    if size > 200_000:
                        yield told()
                        out.clear()
                        size = 0

        for pdf in batches:
            cols = [pdf[c].to_numpy() for c in ("token", "class", "star", "n", "pos")]
            cols.append(pdf["bits"].to_numpy())
            if rest is not None:
                cols = [np.concatenate([r, c]) for r, c in zip(rest, cols)]
            if not len(cols[0]):
                continue
            upto = int(np.searchsorted(cols[0], cols[0][-1]))
            if upto:
                yield from lists(cols, upto)
            rest = [c[upto:] for c in cols]
        if rest is not None and len(rest[0]):
            yield from lists(rest, len(rest[0]))
        if out:
            yield told()
    return run


def _row_filter(rows: DataFrame):
    """A filter of fixed size that passes every ``row_key`` of ``rows`` and few others."""
    spark = rows.sparkSession
    slot = F.pmod(F.col("row_key"), F.lit(1 << FILTER_BITS))
    parts = (rows.select(F.shiftright(slot, 6).cast("int").alias("cell"),
                         F.expr("shiftleft(1L, cast(row_key & 63 as int))").alias("bit"))
             .groupBy("cell").agg(F.bit_or("bit").alias("bits")).toPandas())
    cells = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    cells[parts["cell"].to_numpy(np.int64)] = parts["bits"].to_numpy(np.int64)
    shared = spark.sparkContext.broadcast(cells)

    @F.pandas_udf("boolean")
    def passes(key: pd.Series) -> pd.Series:
        at = key.to_numpy(np.int64) & ((1 << FILTER_BITS) - 1)
        return pd.Series((shared.value[at >> 6] >> (at & 63)) & 1 == 1)

    return passes


def _wide_bitmaps(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            sets = [shingles(words, width) for words in word_hashes(pdf["text"])]
            yield pd.DataFrame({"class": pdf["class"], "n": [len(s) for s in sets],
                                "bits": [_bitmap(s, WIDE_BITS) for s in sets]})
    return run


def _bits_apart(one: bytes, other: bytes) -> int:
    """Bits in which two bitmaps differ, the wider one folded to the width of the other."""
    a, b = sorted((np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)), key=len)
    while len(b) > len(a):
        b = b[:len(b) // 2] ^ b[len(b) // 2:]
    return int(np.bitwise_count(a ^ b).sum(dtype=np.int64))


def _close_bitmaps(threshold: float):
    """Keep the pairs whose wide bitmaps allow enough overlap."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            both = (pdf["n_a"] + pdf["n_b"]).to_numpy()
            apart = np.array([_bits_apart(a, b) for a, b in zip(pdf["bits_a"], pdf["bits_b"])], np.int64)
            yield pdf.loc[(both - apart) / 2 + 1e-6 >= threshold / (1 + threshold) * both, ["a", "b"]]
    return run


def _close_pairs(pairs: DataFrame, texts: DataFrame, width: int, threshold: float) -> DataFrame:
    """The pairs of classes ``a``, ``b`` that wide bitmaps don't rule out; only bitmaps travel."""
    some = texts.join(pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct(), "class", "left_semi")
    bitmaps = stored(some.mapInPandas(_wide_bitmaps(width), "class long, n int, bits binary"), "bitmaps")
    for side in ("a", "b"):
        pairs = pairs.join(bitmaps.select(
            F.col("class").alias(side), F.col("n").alias(f"n_{side}"), F.col("bits").alias(f"bits_{side}")), side)
    return stored(pairs.mapInPandas(_close_bitmaps(threshold), "a long, b long"), "close")


def _overlaps(width: int, threshold: float):
    """Keep the pairs whose whole sets are similar enough."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            keep = []
            for a, b in zip(word_hashes(pdf["text_a"]), word_hashes(pdf["text_b"])):
                a, b = shingles(a, width), shingles(b, width)
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(common >= threshold * (len(a) + len(b) - common) - 1e-9 and common > 0)
            yield pdf.loc[keep, ["a", "b"]]
    return run


def _linked(pairs: DataFrame, texts: DataFrame, width: int, threshold: float) -> DataFrame:
    """The pairs of classes ``a``, ``b`` whose texts are similar enough."""
    return (pairs.join(texts.select(F.col("class").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("class").alias("b"), F.col("text").alias("text_b")), "b")
            .mapInPandas(_overlaps(width, threshold), "a long, b long"))


def _centres(links: DataFrame, connected: DataFrame) -> DataFrame:
    """The ``centre`` of the star of each linked ``class``: its leader with the most links."""
    most = (links.groupBy("a").agg(F.count("*").alias("n")).join(connected, F.col("a") == F.col("node"))
            .groupBy("root").agg(F.max(F.struct("n", "a"))["a"].alias("centre")))
    return connected.join(stored(most, "centres"), "root").select(F.col("node").alias("class"), "centre")


def _stars(keys: DataFrame, texts: DataFrame, width: int, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Links of classes with leaders of their keys, and the stars that these links connect.

    At first the leader of a key is its smallest class; in the second round it
    is the centre of a star that has the key, so that stragglers find the crowd
    they belong to. A class is compared with the leaders that most of its keys name.
    """
    stars = connected = None
    for _ in range(2):
        star = F.lit(None).cast("long") if connected is None else F.col("centre")
        rows = keys if connected is None else keys.join(_centres(stars, connected), "class", "left")
        rows = rows.select("class", "key", star.alias("star"))
        leaders = stored(rows.groupBy("key").agg(F.coalesce(F.min("star"), F.min("class")).alias("leader")), "leaders")
        votes = (rows.join(leaders, "key").where(F.coalesce("star", "class") != F.col("leader"))
                 .groupBy("class", "leader").agg(F.count("*").alias("votes")))
        first = Window.partitionBy("class").orderBy(F.desc("votes"), "leader")
        compared = stored(votes.withColumn("_rank", F.row_number().over(first)).where(F.col("_rank") <= LEADERS)
                          .select(F.col("class").alias("b"), F.col("leader").alias("a")), "compared")
        found = _linked(compared, texts, width, threshold)
        stars = stored(found if stars is None else stars.union(found), "stars")
        connected = stored(connected_components(stars), "connected")
    return stars, connected


def _open_pairs(lists: DataFrame, classes: DataFrame, connected: DataFrame, threshold: float,
                tried: DataFrame | None = None) -> DataFrame:
    """Pairs of classes that may link stars that aren't connected yet, once for each list they meet in.

    At first only the likeliest pair of any two stars in each list. Given these
    as ``tried``, all pairs: only stars that one of them joins, but that still are apart, can have any.
    """
    starred = classes.join(connected.withColumnRenamed("node", "class"), "class", "left").select(
        "class", "bits", F.coalesce("root", "class").alias("star"))
    if tried is not None:
        sides = starred.select(F.col("class").alias("a"), F.col("star").alias("one")), starred.select(
            F.col("class").alias("b"), F.col("star").alias("other"))
        apart = tried.join(sides[0], "a").join(sides[1], "b").where("one <> other")
        starred = stored(starred.join(apart.select(F.explode(F.array("one", "other")).alias("star")).distinct(), "star"), "apart")
    entries = stored(lists.join(starred.select("class", "star"), "class"), "entries")
    # Lists within one star are skipped as a whole, before any bitmap travels.
    open_lists = entries.groupBy("token").agg((F.min("star") != F.max("star")).alias("open")).where("open").select("token")
    entries = entries.join(open_lists, "token").join(starred.drop("star"), "class")
    parts = int(lists.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (entries.select("token", "class", "star", "n", "pos", "bits").repartition(parts, "token")
            .sortWithinPartitions("token", "n", "class")
            .mapInPandas(_meetings(threshold, tried is None), "a long, b long, na int, nb int, pa int, pb int"))


def near_copy_groups(docs: DataFrame, width: int = 5, threshold: float = 0.75) -> DataFrame:
    """Group texts connected by links of Jaccard similarity ``threshold`` or more.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored.
    One row per input row, repeated rows included: ``doc_id``, ``row_key`` (a
    hash of id and text), ``n_shingles`` (size of the set), ``component_id``
    (the smallest id in the group) and ``component_row`` (the row key of one
    text of the group, the same for all its rows). Null and empty texts have
    no shingles and stay alone under their own id. Null ids are ignored when
    the smallest is taken; a group of null ids only has a null component.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.xxhash64(F.col("doc_id").cast("long"), "text").alias("row_key"))
    profile = stored(rows.mapInPandas(
        _profiles(width), "doc_id long, row_key long, n int, class long, bits binary, bands array<long>"), "profiles")
    classes = stored(profile.where("n > 0").groupBy("class").agg(
        F.min("row_key").alias("row_key"), F.min("doc_id").alias("least_id"),
        F.min("bits").alias("bits")), "classes")

    total = profile.agg(F.sum("n")).first()[0] or 0
    frequent = spark.sparkContext.broadcast(frequent_shingles(rows, width, total))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(4 * parts, total // BLOCK_SHINGLES)
    lists = stored(rows.select("text").mapInPandas(_packed_entries(width, threshold, frequent, buckets),
                                                   "bucket int, entries binary").groupBy("bucket")
                   .applyInPandas(_meeting_entries(threshold), "token long, class long, n int, pos int"), "lists")
    wanted = stored(classes.join(lists.select("class").distinct(), "class").select("row_key", "class"), "meeting")
    texts = stored(rows.where(_row_filter(wanted)("row_key")).select("row_key", "text")
                   .join(wanted, "row_key").dropDuplicates(["row_key"]), "texts")

    keys = stored(profile.join(wanted.select("row_key", "class"), ["row_key", "class"])
                  .select("class", F.explode("bands").alias("key")).distinct(), "keys")
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    stars, connected = _stars(stored(keys.join(shared, "key"), "keys"), texts, width, threshold)

    # One link joins two stars, so the likeliest pair of any two comes first.
    met = _open_pairs(lists, classes, connected, threshold).select("a", "b").distinct()
    tried = stored(met, "tried")
    close = _close_pairs(tried, texts, width, threshold)
    links = stored(stars.union(_linked(close, texts, width, threshold)), "linked")
    connected = stored(connected_components(links), "connected")

    # What is left between stars is bounded by all lists together and by wider bitmaps, then compared.
    share = threshold / (1 + threshold)
    hopeful = stored(_open_pairs(lists, classes, connected, threshold, tried).groupBy("a", "b").agg(
        F.count("*").alias("met"), F.max("na").alias("na"), F.max("nb").alias("nb"),
        F.max("pa").alias("pa"), F.max("pb").alias("pb"))
        .where(F.expr(f"met + least(na - pa - 1, nb - pb - 1) + 1e-6 >= {share} * (na + nb)"))
        .select("a", "b").join(tried, ["a", "b"], "left_anti"), "pairs")
    close = _close_pairs(hopeful, texts, width, threshold)
    links = stored(links.union(_linked(close, texts, width, threshold)), "linked")
    connected = stored(connected_components(links), "connected")

    grouped = classes.join(connected.withColumnRenamed("node", "class"), "class", "left").select(
        "class", "least_id", "row_key", F.coalesce("root", "class").alias("root"))
    least = grouped.groupBy("root").agg(F.min("least_id").alias("component_id"),
                                        F.min("row_key").alias("component_row"))
    answer = stored(grouped.select("class", "root").join(least, "root").drop("root"), "answer")
    return profile.drop("bits", "bands").join(answer, "class", "left").select(
        "doc_id", "row_key", F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.when(F.col("n") > 0, F.col("component_row")).otherwise(F.col("row_key")).alias("component_row"))
