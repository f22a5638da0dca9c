"""Byte-level BPE encoding and decoding with a compiled lexicon of frequent words.

The corpus' frequent words and their token ids are compiled into a minimal acyclic
transducer: an automaton whose words share their endings as well as their
beginnings, with a number on each arc; the numbers along a word add up to its place
in the table of ids. It is one flat file that Spark ships to every executor,
where all workers map the same pages. Words that aren't in it are merged exactly,
so the lexicon changes the speed and never the result.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.storage import new_run_dir, write_bytes

SPACE, LETTER, NUMBER, OTHER = range(4)
_WHITE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Bytes of text that are unpacked and handled together; a batch can hold far more.
PART_BYTES = 1 << 19
_LONG = 48  # bytes from which a word is merged by itself
_MAX_KNOWN = 100_000  # merged words that a worker remembers
_MAX_COUNTED = 300_000  # words that a worker counts before it drops rare ones


# --- splitting text into words -------------------------------------------------


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Whether each code point is white space, a letter, a number or something else."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    for c in range(0x110000):
        if (first := unicodedata.category(chr(c))[0]) in "LN":
            kinds[c] = LETTER if first == "L" else NUMBER
    kinds[_WHITE] = SPACE
    return kinds


def split_words(texts: list[str]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes, where each word starts in them (and the end), and each text's first word.

    Words are runs of letters, of numbers or of other characters, each with the one
    space before it; English contractions; and what white space is left.
    """
    whole = "".join(texts)
    ends = np.cumsum([len(t) for t in texts])
    if not whole:
        return b"", np.zeros(1, np.int64), np.zeros(len(texts) + 1, np.int64)
    chars = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
    n, kind = len(chars), _kinds()[chars]
    edge = np.zeros(n + 3, bool)  # where a text starts, or all end
    edge[0] = edge[n:] = True
    edge[ends] = True
    start = edge.copy()
    start[1:n] |= kind[1:] != kind[:-1]
    after = np.flatnonzero((kind[1:] != SPACE) & (kind[:-1] == SPACE) & ~edge[1:n]) + 1
    start[after - 1] = True
    start[after] = chars[after - 1] != 32
    marks = np.flatnonzero((chars == 39) & start[:n])
    if len(marks):
        ahead = np.concatenate((chars, [0, 0, 0]))
        a, b = np.where(edge[marks + 1], 0, ahead[marks + 1]), np.where(edge[marks + 1] | edge[marks + 2], 0, ahead[marks + 2])
        short = np.isin(a, [ord(c) for c in "stmd"])
        long = ((a == ord("r")) | (a == ord("v"))) & (b == ord("e")) | (a == ord("l")) & (b == ord("l"))
        start[marks[short | long] + 1] = False
        start[marks[short] + 2] = start[marks[long] + 3] = True
    start = np.append(np.flatnonzero(start[:n]), n)
    first = np.searchsorted(start, np.concatenate(([0], ends)))
    raw = whole.encode()
    if len(raw) > n:
        width = 1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF)
        start = np.concatenate(([0], np.cumsum(width)))[start]
    return raw, start, first


# --- flat tables ---------------------------------------------------------------


def pack(rows: np.ndarray, columns: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lay sparse rows of up to 256 columns over each other in one flat table, shifted so that no cells meet.

    Returns each row's shift, each given cell's place, and the row that owns each place
    (-1: none). ``rows`` is sorted.
    """
    cells = np.searchsorted(rows, np.arange(n_rows + 1))
    sizes = np.diff(cells)
    used = np.zeros(3 * len(rows) + 1024, bool)
    used[:256] = True  # no shift is below zero
    shift, at = np.zeros(n_rows, np.int64), 256
    for row in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)].tolist():
        own = columns[cells[row] : cells[row + 1]]
        while used[at + own].any():
            at += 1
            if at + 256 >= len(used):
                used = np.concatenate((used, np.zeros(len(used), bool)))
        shift[row] = at
        used[at + own] = True
    single = np.flatnonzero(sizes == 1)  # these fill the gaps
    used = np.concatenate((used, np.zeros(len(single), bool)))
    shift[single] = np.flatnonzero(~used)[: len(single)] - columns[cells[single]]
    place = shift[rows] + columns
    owner = np.full(int(shift.max(initial=0)) + 257, -1, np.int32)
    owner[place] = rows
    return shift, place, owner


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indices of all ranges, one after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


# --- the vocabulary and exact merges -------------------------------------------


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


@dataclass
class Vocabulary:
    """Ids of bytes, merges and special tokens, from a byte-level tokenizer's JSON text."""

    byte_ids: np.ndarray
    pairs: np.ndarray  # sorted: left id * 2**32 + right id
    rank: np.ndarray  # of each pair
    merged: np.ndarray  # id by rank
    special: dict[str, int]
    token_bytes: list[bytes]
    known: dict[bytes, np.ndarray] = field(default_factory=dict)

    @staticmethod
    def parse(text: str) -> Vocabulary:
        spec = json.loads(text)
        ids, letters = spec["model"]["vocab"], _byte_letters()
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        left, right = (np.array([ids[m[k]] for m in merges], np.int64) for k in (0, 1))
        pairs = (left << 32) + right
        order = np.argsort(pairs)
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        of_letter = {c: b for b, c in enumerate(letters)}
        token_bytes = [b""] * (max([*ids.values(), *special.values()]) + 1)
        for token, i in ids.items():
            token_bytes[i] = bytes(of_letter[c] for c in token)
        for token, i in special.items():
            token_bytes[i] = token.encode()
        return Vocabulary(
            np.array([ids[c] for c in letters], np.int64), pairs[order], order,
            np.array([ids["".join(m)] for m in merges], np.int64), special, token_bytes,
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Each pair's place among the merges; beyond all merges if it is none."""
        pairs = (left << 32) + right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.rank[at], len(self.merged))

    def merge(self, words: list[bytes]) -> list[np.ndarray]:
        """The ids of each word: always the first of the earliest merges that applies."""
        found: list[np.ndarray] = [np.zeros(0, np.int64)] * len(words)
        sizes = np.array([len(w) for w in words], np.int64)
        for i in np.flatnonzero(sizes >= _LONG).tolist():
            found[i] = self._merge_long(words[i])
        least = 0
        for width in (6, 9, 12, 16, 24, _LONG - 1):
            at = np.flatnonzero((sizes > least) & (sizes <= width))
            if len(at):
                ids, counts = self._merge_short([words[i] for i in at.tolist()], width)
                ends = np.cumsum(counts).tolist()
                flat = ids[np.arange(width) < counts[:, None]]
                for i, a, b in zip(at.tolist(), [0, *ends], ends, strict=False):
                    found[i] = flat[a:b]
            least = width
        return found

    def _merge_short(self, words: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of up to ``width`` bytes, one row each, and how many each has. All take each step together."""
        raw = np.frombuffer(b"".join([w.ljust(width, b"\0") for w in words]), np.uint8).reshape(-1, width)
        counts, none = np.array([len(w) for w in words], np.int64), len(self.merged)
        columns = np.arange(width)
        ids = np.where(columns < counts[:, None], self.byte_ids[raw], -1)
        ranks = np.full(ids.shape, none)
        ranks[:, :-1] = self._ranks(ids[:, :-1], ids[:, 1:])
        done, who = ids.copy(), np.arange(len(words))
        while len(who):
            best = ranks.argmin(axis=1)
            rows = np.arange(len(who))
            rank = ranks[rows, best]
            if (over := rank == none).any():
                done[who[over]] = ids[over]
                who, ids, ranks, best, rank = who[~over], ids[~over], ranks[~over], best[~over], rank[~over]
                rows = rows[: len(who)]
            counts[who] -= 1
            moved = np.minimum(columns + (columns > best[:, None]), width - 1)
            ids, ranks = np.take_along_axis(ids, moved, 1), np.take_along_axis(ranks, moved, 1)
            ids[:, -1], ranks[:, -1] = -1, none
            ids[rows, best] = self.merged[rank]
            ranks[rows, best] = self._ranks(ids[rows, best], ids[rows, np.minimum(best + 1, width - 1)])
            left = np.maximum(best - 1, 0)
            ranks[rows, left] = np.where(best > 0, self._ranks(ids[rows, left], ids[rows, best]), ranks[rows, left])
        return done, counts

    def _merge_long(self, word: bytes) -> np.ndarray:
        """One word of any length, with a queue of the pairs that can merge."""
        ids = self.byte_ids[np.frombuffer(word, np.uint8)].tolist()
        after, before = [*range(1, len(ids)), -1], list(range(-1, len(ids) - 1))
        ranks, none = self._ranks(np.array(ids[:-1]), np.array(ids[1:])).tolist(), len(self.merged)
        queue = [(r, i, ids[i], ids[i + 1]) for i, r in enumerate(ranks) if r < none]
        heapq.heapify(queue)
        while queue:
            rank, i, a, b = heapq.heappop(queue)
            j = after[i]
            if ids[i] != a or j < 0 or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = int(self.merged[rank]), -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y >= 0 and (r := int(self._ranks(np.array([ids[x]]), np.array([ids[y]]))[0])) < none:
                    heapq.heappush(queue, (r, x, ids[x], ids[y]))
        return np.array([i for i in ids if i >= 0])

    def ids_of(self, words: list[bytes]) -> list[np.ndarray]:
        """As :meth:`merge`, remembering words for the next call."""
        if new := [w for w in dict.fromkeys(words) if w not in self.known]:
            if len(self.known) + len(new) > _MAX_KNOWN:
                self.known = {}
                new = list(dict.fromkeys(words))
            self.known.update(zip(new, self.merge(new), strict=True))
        return [self.known[w] for w in words]


# --- the lexicon ---------------------------------------------------------------

_PARTS = ("shift", "owner", "target", "count", "final", "starts", "ids")


def compile_lexicon(words: list[bytes], vocabulary: Vocabulary) -> np.ndarray:
    """The transducer of ``words``, as one flat array: the parts' lengths, then the parts.

    Words are added in order; as soon as no later word can pass a state, it is replaced
    by an equal one if there is any. Each arc's number is how many words come before those
    behind it, so a word's numbers and final marks on its way add up to its place.
    """
    words = sorted({w for w in words if w})
    arcs: list[dict[int, int]] = [{}]
    final = [0]
    same: dict[tuple, int] = {}
    path: list[tuple[int, int]] = []  # state and byte of each arc of the last word

    def settle(depth: int) -> None:
        while len(path) > depth:
            state, byte = path.pop()
            child = arcs[state][byte]
            arcs[state][byte] = same.setdefault((final[child], *arcs[child].items()), child)

    last = b""
    for word in words:
        common = len(os.path.commonprefix([last, word]))
        settle(common)
        state = arcs[path[-1][0]][path[-1][1]] if path else 0
        for byte in word[common:]:
            arcs.append({})
            final.append(0)
            arcs[state][byte] = len(arcs) - 1
            path.append((state, byte))
            state = len(arcs) - 1
        final[state] = 1
        last = word
    settle(0)

    number, order, stack = {0: 0}, [0], [0]  # states still in use
    while stack:
        for child in arcs[stack.pop()].values():
            if child not in number:
                number[child] = len(order)
                order.append(child)
                stack.append(child)
    behind: dict[int, int] = {}
    for state in sorted(order, reverse=True):  # a child was made after its first parent, but may be shared by an older one
        _count(state, arcs, final, behind)
    rows, columns, targets, counts = [], [], [], []
    for k, state in enumerate(order):
        passed = final[state]
        for byte, child in sorted(arcs[state].items()):
            rows.append(k)
            columns.append(byte)
            targets.append(number[child])
            counts.append(passed)
            passed += behind[child]
    shift, place, owner = pack(np.array(rows, np.int64), np.array(columns, np.int64), len(order))
    target, count = np.zeros((2, len(owner)), np.int32)
    target[place], count[place] = targets, counts
    ids = vocabulary.merge(words)
    parts = {
        "shift": shift, "owner": owner, "target": target, "count": count, "final": [final[s] for s in order],
        "starts": np.concatenate(([0], np.cumsum([len(x) for x in ids]))), "ids": np.concatenate([*ids, []]),
    }
    flat = [np.asarray(parts[k], np.int32) for k in _PARTS]
    return np.concatenate([np.array([len(x) for x in flat], np.int32), *flat])


def _count(state: int, arcs: list[dict[int, int]], final: list[int], behind: dict[int, int]) -> None:
    """Words that end at or behind ``state``."""
    stack = [state]
    while stack:
        top = stack[-1]
        waiting = [c for c in arcs[top].values() if c not in behind]
        if waiting:
            stack.extend(waiting)
        else:
            behind[top] = final[top] + sum(behind[c] for c in arcs[top].values())
            stack.pop()


@dataclass
class Codec:
    """A vocabulary and a lexicon that belongs to it."""

    vocabulary: Vocabulary
    lexicon: np.ndarray

    def __post_init__(self) -> None:
        sizes = self.lexicon[: len(_PARTS)].tolist()
        at = np.cumsum([len(_PARTS), *sizes])
        self.part = {k: self.lexicon[a:b] for k, a, b in zip(_PARTS, at[:-1], at[1:], strict=True)}
        tokens = self.vocabulary.token_bytes
        self.token_at = np.concatenate(([0], np.cumsum([len(t) for t in tokens])))
        self.token_text = np.frombuffer(b"".join(tokens), np.uint8)

    def look_up(self, raw: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Each word's place in the lexicon, or -1; all words take each step together."""
        p, sizes = self.part, np.diff(start)
        place = np.full(len(sizes), -1, np.int64)
        who, state, total, at = np.arange(len(sizes)), np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), start[:-1]
        step = 0
        while len(who):
            cell = p["shift"][state] + raw[at + step]
            ok = p["owner"][cell] == state
            who, cell, at, total = who[ok], cell[ok], at[ok], total[ok]
            state, total = p["target"][cell], total + p["count"][cell]
            step += 1
            over = sizes[who] == step
            ended = over & (p["final"][state] == 1)
            place[who[ended]] = total[ended]
            who, state, at, total = who[~over], state[~over], at[~over], total[~over]
        return place

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and where each text's ids start (and the end)."""
        segments, texts_at, marks = texts, None, []
        if any(s in t for t in texts for s in self.vocabulary.special):
            segments, texts_at, marks = self._cut(texts)
        raw, start, first = split_words(segments)
        if len(start) > 1:
            place = self.look_up(np.frombuffer(raw, np.uint8), start)
        else:
            place = np.zeros(0, np.int64)
        starts, ids = self.part["starts"].astype(np.int64), self.part["ids"]
        missing = np.flatnonzero(place < 0)
        words = [raw[a:b] for a, b in zip(start[missing].tolist(), start[missing + 1].tolist(), strict=True)]
        new = dict(zip(dict.fromkeys(words), range(len(words)), strict=False))
        merged = self.vocabulary.ids_of(list(new))
        place[missing] = np.fromiter(map(new.__getitem__, words), np.int64, len(words)) + len(starts) - 1
        starts = np.concatenate((starts, len(ids) + np.cumsum([len(m) for m in merged], dtype=np.int64)))
        ids = np.concatenate((ids, *merged)).astype(np.uint32)
        sizes = starts[place + 1] - starts[place]
        out = ids[_ranges(starts[place], sizes)]
        ends = np.concatenate(([0], np.cumsum(sizes)))[first]
        if texts_at is None:
            return out, ends
        return self._with_marks(out, ends, texts_at, marks)

    def _cut(self, texts: list[str]) -> tuple[list[str], list[int], list[int]]:
        """Texts cut at special tokens; each text's first segment; the token behind each segment, or -1."""
        segments, texts_at, marks = [], [], []
        special = self.vocabulary.special
        for text in texts:
            texts_at.append(len(segments))
            while found := [(text.find(s), -len(s), s) for s in special if s in text]:
                at, _, token = min(found)
                segments.append(text[:at])
                marks.append(special[token])
                text = text[at + len(token) :]
            segments.append(text)
            marks.append(-1)
        return segments, [*texts_at, len(segments)], marks

    @staticmethod
    def _with_marks(ids: np.ndarray, ends: np.ndarray, texts_at: list[int], marks: list[int]) -> tuple[np.ndarray, np.ndarray]:
        own = np.array(marks)
        at = np.flatnonzero(own >= 0)
        moved = ends + np.concatenate(([0], np.cumsum(own >= 0)))
        return np.insert(ids, ends[at + 1], own[at].astype(np.uint32)), moved[texts_at]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that aren't UTF-8 become replacement characters, unknown ids nothing."""
        ids = ids[ids < len(self.token_at) - 1].astype(np.int64)
        return self.token_text[_ranges(self.token_at[ids], np.diff(self.token_at)[ids])].tobytes().decode("utf-8", "replace")


def in_parts(texts: pa.Array, most: int = PART_BYTES) -> Iterator[list[str]]:
    """Neighbouring texts of about ``most`` bytes together, null as empty; the rest of the batch stays packed."""
    part = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // most
    for a, b in pairwise([0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]):
        yield [t or "" for t in texts[a:b].to_pylist()]


def packed(ids: np.ndarray, at: np.ndarray) -> pa.Array:
    """One binary value per text, of its little-endian unsigned 32-bit ids."""
    return pa.Array.from_buffers(
        pa.binary(), len(at) - 1, [None, pa.py_buffer((4 * at).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]
    )


def coded_parts(codec: Codec, texts: pa.Array) -> Iterator[pa.Array]:
    """``(ids, decoded)`` of each text, part by part, so a worker never holds a whole batch of either."""
    for part in in_parts(texts):
        ids, at = codec.encode(part)
        decoded = pa.array([codec.decode(ids[a:b]) for a, b in pairwise(at.tolist())], pa.string())
        yield pa.StructArray.from_arrays([packed(ids, at), decoded], ["ids", "decoded"])


# --- Spark ---------------------------------------------------------------------


def _common_words(rare: float):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The words that make up at least the share ``rare`` of this partition's words."""
        words, total = Counter(), 0
        for batch in batches:
            for texts in in_parts(batch.column(0)):
                raw, start, _ = split_words(texts)
                at = start.tolist()
                words.update([raw[a:b] for a, b in zip(at[:-1], at[1:], strict=True)])
                total += len(at) - 1
                if len(words) > _MAX_COUNTED:
                    words = Counter({w: n for w, n in words.items() if n > max(1, rare / 4 * total)})
        common = {w: n for w, n in words.items() if n > max(1, rare * total) and len(w) < _LONG}
        yield pa.RecordBatch.from_arrays([pa.array(list(common), pa.binary()), pa.array(list(common.values()), pa.int64())], ["word", "n"])

    return count


def frequent_words(docs: DataFrame, text_col: str = "text", most: int = 50_000, rare: float = 2e-6) -> list[bytes]:
    """The corpus' ``most`` frequent words, counted over all texts; at most that many reach the driver."""
    counts = docs.select(text_col).mapInArrow(_common_words(rare), "word binary, n bigint")
    top = counts.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(most)
    return [bytes(r["word"]) for r in top.collect()]


@lru_cache(maxsize=1)
def _codec(vocabulary: str, name: str) -> Codec:
    return Codec(Vocabulary.parse(vocabulary), np.memmap(SparkFiles.get(name), np.int32, "r"))


@dataclass(frozen=True)
class Tokenizer:
    """Columns that encode and decode with one vocabulary and one lexicon."""

    spark: SparkSession
    vocabulary: object  # broadcast JSON text
    lexicon: str  # name of the file that Spark ships

    @staticmethod
    def build(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> Tokenizer:
        """Compile the frequent words of ``docs`` for a byte-level BPE tokenizer's JSON file."""
        spark = docs.sparkSession
        with open(tokenizer_file, encoding="utf-8") as f:
            text = f.read()
        flat = compile_lexicon(frequent_words(docs, text_col), Vocabulary.parse(text))
        name = f"lexicon-{uuid.uuid4().hex}.bin"
        path = f"{new_run_dir(spark, 'lexicon')}/{name}"
        write_bytes(spark, path, flat.tobytes())
        spark.sparkContext.addFile(path)
        return Tokenizer(spark, spark.sparkContext.broadcast(text), name)

    def encode(self, text: Column | str) -> Column:
        """Token ids as packed little-endian unsigned 32-bit integers; none for a null or empty text."""
        vocabulary, name = self.vocabulary, self.lexicon

        @F.arrow_udf("binary")
        def of_batch(texts: pa.Array) -> pa.Array:
            codec = _codec(vocabulary.value, name)
            return pa.concat_arrays([packed(*codec.encode(part)) for part in in_parts(texts)])

        return of_batch(text)

    def decode(self, ids: Column | str) -> Column:
        """The text of packed token ids; empty for null."""
        vocabulary, name = self.vocabulary, self.lexicon

        @F.arrow_udf("string")
        def of_batch(packed_ids: pa.Array) -> pa.Array:
            codec = _codec(vocabulary.value, name)
            return pa.array([codec.decode(np.frombuffer(x.as_py() or b"", "<u4")) for x in packed_ids], pa.string())

        return of_batch(ids)

    def round_trip(self, text: Column | str) -> Column:
        """``(ids, decoded)``: packed token ids as from :meth:`encode`, and the text that they decode to.

        Both come from one call. Spark would encode a text again to decode a column of :meth:`encode`.
        """
        vocabulary, name = self.vocabulary, self.lexicon

        @F.arrow_udf("struct<ids: binary, decoded: string>")
        def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _codec(vocabulary.value, name)
            for texts in batches:
                yield from coded_parts(codec, texts)

        return of_batches(text)


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def round_trip(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, ids, decoded)`` per document: its packed token ids, and the text that they decode to.

    A null text counts as empty and has no ids. Repeated rows and null ids are
    encoded like others; further columns are ignored; an empty table gives an empty one.
    """
    return _coded(docs, tokenizer_file, id_col, text_col).select(id_col, "ids", "decoded")


def _coded(docs: DataFrame, tokenizer_file: str, id_col: str, text_col: str) -> DataFrame:
    """``(id, text, ids, decoded)`` per document."""
    tokenizer = Tokenizer.build(docs, tokenizer_file, text_col)
    coded = docs.select(F.col(id_col), F.col(text_col).alias("text"), tokenizer.round_trip(text_col).alias("coded"))
    return coded.select(id_col, "text", "coded.ids", "coded.decoded")


def _digests() -> list[Column]:
    return [
        (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def token_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Number of tokens, and digests of the ids and of the decoded text, per document."""
    return round_trip(docs, tokenizer_file).select("doc_id", *_digests())


def checked_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """The packed token ids of each document beside their digests.

    ``decodes`` tells whether the ids give back the very text; a null text counts as empty.
    """
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return _coded(docs, tokenizer_file, "doc_id", "text").select("doc_id", "ids", *_digests(), same.alias("decodes"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded with the 50k byte-level vocabulary."""
    return token_digests(spark.read.parquet(f"{data_dir}/documents.parquet"), default_tokenizer_file())
