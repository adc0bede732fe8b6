"""Packing of tokenised documents into sequences of one length, with as few as possible."""

from __future__ import annotations

import re
import unicodedata
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.numbering import numbered
from panelspark.llm.wordhash import Words, text_blocks
from panelspark.sources.tables import reliable_checkpoint

#: Words of which a worker remembers the tokens, in about 150 MB, before it starts afresh.
REMEMBERED = 2_000_000
NAMES = ["doc_id", "piece", "start", "length", "ids_crc32"]
TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


#: Letters, then ASCII punctuation: the two are tokenised apart.
PLAIN = re.compile(r"([^\W\d_]*)([!-/:-@\[-`{-~]*)")


def _byte_letters() -> str:
    """The letter that byte-level tokenizers write for each byte: itself if it is printable, else
    the next letter from U+0100 on."""
    shown, out = {*range(33, 127), *range(161, 173), *range(174, 256)}, []
    for byte in range(256):
        out.append(chr(byte if byte in shown else 256 + sum(b not in shown for b in range(byte))))
    return "".join(out)


def word_coder(path: str) -> Callable[[list[str]], dict[str, bytes]]:
    """A function from distinct words to their token ids, as little-endian 32-bit numbers.

    ``path`` names the file of a byte-level BPE tokenizer that drops white space, lower-cases and
    splits letters from punctuation. Words of letters followed by punctuation, nearly all words,
    go straight to its BPE model, which is several times as fast as the whole tokenizer.
    """
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(path)
    bpe, letters, parts = whole.model, _byte_letters(), {}

    def part_ids(part: str) -> bytes | None:
        """The ids of letters or of punctuation; None if lower-casing leaves other characters."""
        if part not in parts:
            if len(parts) >= REMEMBERED // 4:
                parts.clear()
            low = unicodedata.normalize("NFC", part)
            low = low.lower() if "\u03a3" not in low else "".join(map(str.lower, low))  # a last sigma has a form of its own
            shown = low if low.isascii() else low.encode().decode("latin-1").translate(letters)
            same = not part or low.isalpha() == part[0].isalpha()
            parts[part] = array("I", [t.id for t in bpe.tokenize(shown)]).tobytes() if same else None
        return parts[part]

    def code(words: list[str]) -> dict[str, bytes]:
        known, rest = {"": b""}, []
        for word in words:
            plain = PLAIN.fullmatch(word)
            if plain and (plain[1].isalpha() or not plain[1]) and (head := part_ids(plain[1])) is not None:
                known[word] = head + part_ids(plain[2])
            elif word:
                rest.append(word)
        if rest:
            for word, found in zip(rest, whole.encode_batch(rest, add_special_tokens=False), strict=True):
                known[word] = np.array(found.ids, np.uint32).tobytes()
        return known

    return code


class WordTokens:
    """Token ids of the words met so far, in a hash table with two places for each word.

    A word that finds both places taken replaces the second; the other is coded again if it
    comes back.
    """

    def __init__(self, tokenizer: str, bits: int = 22):
        self.code, self.bits, self.mask = word_coder(tokenizer), np.uint64(bits), np.uint64((1 << bits) - 1)
        self.clear()

    def clear(self) -> None:
        self.keys, self.entry = np.zeros(int(self.mask) + 1, np.uint64), np.zeros(int(self.mask) + 1, np.int32)
        self.starts, self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def __call__(self, data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block of text one after another, and the number of ids before each word."""
        if len(self.starts) > REMEMBERED:
            self.clear()
        hashes = words.hashes
        slot, other = hashes & self.mask, (hashes >> self.bits) & self.mask
        slot = np.where(self.keys[slot] == hashes, slot, other)
        at, missing = self.entry[slot], np.flatnonzero(self.keys[slot] != hashes)
        if len(missing):
            new, sample, place = np.unique(hashes[missing], return_index=True, return_inverse=True)
            at[missing] = len(self.starts) + place
            self.add(data, words, new, missing[sample])
        sizes = self.sizes[at]
        before = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[np.repeat(self.starts[at] - before[:-1], sizes) + np.arange(before[-1])], before

    def add(self, data: np.ndarray, words: Words, new: np.ndarray, sample: np.ndarray) -> None:
        raw = data.tobytes()
        texts = [raw[a:b].decode() for a, b in zip(words.starts[sample], words.ends[sample], strict=True)]
        codes = self.code(texts)
        ids = [codes[text] for text in texts]
        slot = new & self.mask
        slot = np.where(self.keys[slot] == 0, slot, (new >> self.bits) & self.mask)
        entries = len(self.starts) + np.arange(len(new))
        self.keys[slot], self.entry[slot] = new, entries  # of two words in one place the last stays
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(ids), np.uint32)])


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Tokenise each text, append ``end_id`` and cut documents longer than ``capacity``.

    ``tokenizer`` is described at :func:`word_coder`. Returns one row for each piece: ``doc_id``,
    ``piece``, ``start``, ``length`` and the CRC-32 of its ids. A null text is empty.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = WordTokens(tokenizer), np.uint32(end_id).tobytes()
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for row, stop, data, limits in text_blocks(batch.column(1)):
                words = Words(data, limits)
                ids, before = tokens(data, words)
                raw, limits, rows = memoryview(ids).cast("B"), before[words.first].tolist(), []
                for doc_id, low, high in zip(doc_ids[row:stop], limits, limits[1:], strict=False):
                    for k, at in enumerate(range(low, high + 1, capacity)):
                        size = min(capacity, high + 1 - at)
                        crc = zlib.crc32(raw[4 * at : 4 * min(at + size, high)])
                        rows.append((doc_id, k, at - low, size, zlib.crc32(end, crc) if at + size > high else crc))
                columns = zip(*rows, strict=True)
                yield pa.record_batch([pa.array(x, t) for x, t in zip(columns, TYPES, strict=True)], names=NAMES)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def best_filling(lengths: np.ndarray, prices: np.ndarray, copies: np.ndarray, capacity: int) -> np.ndarray:
    """Copies of each length that fit into one sequence and are worth most: a knapsack, by
    dynamic programming over the capacity, with copies taken in groups of 1, 2, 4 and so on."""
    best, steps = np.zeros(capacity + 1), []
    for k in np.flatnonzero(copies):
        left, group = min(int(copies[k]), capacity // int(lengths[k])), 1
        while left:
            n = min(group, left)
            size = n * int(lengths[k])
            more = best[:-size] + n * prices[k]
            taken = more > best[size:]
            best[size:][taken] = more[taken]
            steps.append((k, n, size, taken))
            left, group = left - n, group * 2
    used, room = np.zeros(len(lengths), np.int64), capacity
    for k, n, size, taken in reversed(steps):
        if room >= size and taken[room - size]:
            used[k] += n
            room -= size
    return used


def plan_sequences(lengths: np.ndarray, counts: np.ndarray, capacity: int, rounds: int = 150) -> list[tuple[int, dict[int, int]]]:
    """How many sequences to fill in which way, so that every piece has a place.

    The configuration linear program asks for the least number of fillings that cover the counts.
    Multiplicative weights solve it step by step: every round prices a length by its weight, finds
    the filling worth most at these prices, uses it a whole number of times (half as often as the
    pieces left allow) and lowers the weights of the lengths it covers. What the rounded solution
    leaves is placed by best fit, longest first, also into the gaps of these sequences. All this
    works on counts of equal lengths, so its cost depends on ``capacity`` and not on the data.
    """
    left, weights, plans = counts.copy(), np.ones(len(lengths)), []
    for _ in range(rounds):
        used = best_filling(lengths, lengths * weights, left, capacity)
        if not used.any():
            break
        times = int((left[used > 0] // used[used > 0]).min()) // 2
        if times:
            plans.append((times, {int(lengths[k]): int(used[k]) for k in np.flatnonzero(used)}))
            left -= times * used
        weights *= np.exp(-max(times, 1) * used / counts)
        weights /= weights.max()
    return best_fit(lengths, left, capacity, plans)


def best_fit(lengths: np.ndarray, counts: np.ndarray, capacity: int, plans: list[tuple[int, dict[int, int]]]) -> list[tuple[int, dict[int, int]]]:
    """Add pieces to ``plans``, longest first, each where it leaves the least room."""
    rooms = [(capacity - sum(size * n for size, n in filling.items()), k) for k, (_, filling) in enumerate(plans)]
    rooms.sort()
    for size, left in sorted(zip(lengths.tolist(), counts.tolist(), strict=True), reverse=True):
        while left:
            at = bisect_left(rooms, (size, -1))
            if at == len(rooms):
                plans.append((-(-left // (capacity // size)), {}))
                insort(rooms, (capacity, len(plans) - 1))
                continue
            room, k = rooms.pop(at)
            times, filling = plans[k]
            each = min(room // size, left)
            full = min(times, left // each)
            if full < times:  # the others stay as they are
                plans.append((times - full, filling))
                insort(rooms, (room, len(plans) - 1))
            plans[k] = (full, {**filling, size: filling.get(size, 0) + each})
            insort(rooms, (room - each * size, k))
            left -= full * each
    return plans


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` up to ``capacity``."""
    counts = pieces.groupBy("length").count().orderBy("length").collect()  # at most ``capacity`` rows
    lengths, counts = (np.array([row[i] for row in counts], np.int64) for i in (0, 1))
    rows, sequence, taken = [], 0, dict.fromkeys(lengths.tolist(), 0)
    for times, filling in plan_sequences(lengths, counts, capacity):
        offset = 0
        for size, each in filling.items():
            rows.append((size, taken[size], each, sequence, offset))
            taken[size] += times * each
            offset += size * each
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    size_from = np.searchsorted(table[:, 0], np.arange(capacity + 2))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(name).to_numpy() for name in ("length", "rank"))
            at = np.empty(len(length), np.int64)
            for size in np.unique(length):
                own = length == size
                at[own] = size_from[size] + np.searchsorted(table[size_from[size] : size_from[size + 1], 1], rank[own], "right") - 1
            _, first, each, sequence, offset = table[at].T
            turn, place = np.divmod(rank - first, each)
            columns = [*batch.columns[:-1], pa.array(sequence + turn), pa.array(offset + place * length)]
            yield pa.record_batch(columns, names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    ranked = numbered(pieces, ["length"], ["doc_id", "piece"], "rank").select(*pieces.columns, "rank")
    return ranked.mapInArrow(run, PIECES + ", sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``capacity`` tokens.

    Each document is its token ids and an end id 0. Only documents that are longer than a
    sequence are cut. Returns one row for each piece: ``doc_id``, ``piece`` (from 0), ``start``,
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``; sequences have no gaps. A null or
    empty text is the end id alone. Rows with a null or repeated ``doc_id`` are packed like any
    other. An empty table gives no rows. Other columns are not returned.
    """
    return place_pieces(reliable_checkpoint(token_pieces(docs, tokenizer, capacity)), capacity)
