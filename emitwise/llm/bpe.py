"""Byte-pair encoding as a left-to-right transducer with bounded lookahead, and its decoder.

Merging by rank looks like it needs the whole word, but it does not. The encoding of
a prefix is always the start of a path on which each token follows the one before it
validly, and only one token can end that path at each position. The transducer keeps
that one token per position. A token still to come reaches back at most the length of
the longest token, so this length is the merge list's sufficient lookahead: whatever
all positions within it agree on is final and is emitted. Memory does not grow with
the length of a word.

Which tokens may follow each other is worked out from the merge list: a boundary
between two tokens holds unless symbols on both sides of it would have merged before
either was merged away from it.

Splitting texts into pieces (normalisation, white space, punctuation) is left to the
``tokenizers`` library, so ids equal those of its ``encode``. Pieces recur, so each
worker remembers the ids of those seen last.
"""

from __future__ import annotations

import codecs
import gc
import hashlib
import json
import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import chain
from string import punctuation
from threading import Timer

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from emitwise.llm.storage import text_runs
from emitwise.llm.words import LOWER, SpanHash, TextSlice
from emitwise.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
REMEMBERED_WORDS = 1_000_000
REMEMBERED_PAIRS = 300_000
#: A worker forgets all of it after so many seconds without a task that needs it.
IDLE_SECONDS = 3
NEVER = 1 << 60

MARKS = punctuation.encode()
#: Lower-case letters that normalisation leaves alone: a-z and those of Latin-1. The pattern matches words of them in UTF-8.
PLAIN_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
IS_MARK, IS_ALNUM = (np.array([chr(b) in punctuation if marks else b < 128 and chr(b).isalnum() for b in range(256)]) for marks in (True, False))
PLAIN_WORD = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+")


class MergeTable:
    """What the merge list says about single tokens and pairs of neighbours.

    Raises ValueError for lists in which a merge comes before one that makes its parts;
    training never gives such lists.
    """

    def __init__(self, model: dict):
        self.ids: dict[str, int] = model["vocab"]
        self.suffix: str = model.get("end_of_word_suffix") or ""
        if model.get("continuing_subword_prefix") or model.get("byte_fallback") or model.get("ignore_merges"):
            raise ValueError("only plain merge lists are supported")
        self.ranks: dict[tuple[int, int], int] = {}
        #: For each token, the tokens that stand at its left and right edge while it is built, each with
        #: the rank of the merge that ends it.
        self.left = {i: [(i, NEVER)] for i in self.ids.values()}
        self.right = {i: [(i, NEVER)] for i in self.ids.values()}
        made: dict[int, int] = {}
        self.reachable = set(self.ids.values())
        for rank, merge in enumerate(model["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            x, y, whole = self.ids[a], self.ids[b], self.ids[a + b]
            if whole in made or max(made.get(x, -1), made.get(y, -1)) >= rank:
                raise ValueError("merge list is not in the order of its parts")
            if not (x in self.reachable and y in self.reachable and self.holds(x, y)):
                self.reachable.discard(whole)
            made[whole] = self.ranks[x, y] = rank
            self.left[whole] = [(whole, NEVER), (x, rank), *self.left[x][1:]]
            self.right[whole] = [(whole, NEVER), (y, rank), *self.right[y][1:]]
        self.tokens = {t: i for t, i in self.ids.items() if i in self.reachable}
        #: The sufficient lookahead in symbols.
        self.lookahead = max(len(t.removesuffix(self.suffix) if self.suffix else t) for t in self.tokens)
        #: The longest token with these two last symbols (and the suffix, where it has one).
        self.longest: dict[str, int] = {}
        for token in self.tokens:
            ending = self.suffix if self.suffix and token.endswith(self.suffix) else ""
            symbols = token.removesuffix(ending)
            key = symbols[-2:] + ending
            self.longest[key] = max(len(symbols), self.longest.get(key, 1))
        self._follows: dict[tuple[int, int], bool] = {}

    def holds(self, a: int, b: int) -> bool:
        """Whether the boundary between neighbours ``a`` and ``b`` outlasts all merges."""
        ranks = self.ranks
        for x, x_ends in self.right[a]:
            for y, y_ends in self.left[b]:
                rank = ranks.get((x, y), NEVER)
                if rank < x_ends and rank <= y_ends and rank != NEVER:
                    return False
        return True

    def follows(self, a: int, b: int) -> bool:
        known = self._follows.get((a, b))
        if known is None:
            if len(self._follows) > REMEMBERED_PAIRS:
                self._follows.clear()
            known = self._follows[a, b] = self.holds(a, b)
        return known

    def encode(self, symbols: str) -> Iterator[int]:
        """The tokens of a piece of any length, each given out as soon as no later symbol can change it."""
        tokens, longest, known, reach, size = self.tokens, self.longest, self._follows, self.lookahead, len(symbols)
        whole = tokens.get(symbols + self.suffix)
        if whole is not None:
            yield whole
            return
        last: list[int] = [-1]  # last[i]: token that ends at symbol base + i
        width = [0]
        base = 0
        for end in range(1, size + 1):
            ending = self.suffix if end == size else ""
            here = end - base
            for n in range(min(longest.get(symbols[max(0, end - 2) : end] + ending, 1), here), 0, -1):
                token = tokens.get(symbols[end - n : end] + ending)
                if token is None:
                    continue
                before = last[here - n]
                if n != end:
                    if before < 0:
                        continue
                    fits = known.get((before, token))
                    if not (self.follows(before, token) if fits is None else fits):
                        continue
                last.append(token)
                width.append(n)
                break
            else:
                if end < size:
                    last.append(-2)  # no token ends here: the symbol is unknown
                    width.append(1)
                    continue
                raise ValueError(f"no token for {symbols[max(0, end - reach) : end]!r}")
            if here >= 8 * reach and end < size:
                stable = self._agreed(width, here - reach + 1, here)
                if stable:
                    yield from self._path(last, width, stable)
                    # the token before the cut stays as the left neighbour of what follows
                    last, width, base = last[stable:], [0, *width[stable + 1 :]], base + stable
        yield from self._path(last, width, len(last) - 1)

    @staticmethod
    def _agreed(width: list[int], first: int, final: int) -> int:
        """The last position that the paths to all positions from ``first`` to ``final`` go through."""
        open_ends = set(range(first, final + 1))
        while len(open_ends) > 1:
            furthest = max(open_ends)
            open_ends.remove(furthest)
            open_ends.add(furthest - width[furthest])
        return open_ends.pop()

    @staticmethod
    def _path(last: list[int], width: list[int], end: int) -> list[int]:
        path = []
        while end:
            path.append(last[end])
            end -= width[end]
        return path[::-1]


def runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions in runs of ``sizes`` from ``starts`` on, one run after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


class WordTable:
    """Words and their ids in arrays, sorted by the words' hashes."""

    def __init__(self):
        self.hashes = np.zeros(0, np.uint64)
        self.places = np.zeros((4, 0), np.int64)  # start and length of the word's bytes and of its ids
        self.letters, self.ids = np.zeros(0, np.uint8), np.zeros(0, "<u4")

    def add(self, words: dict[bytes, bytes]) -> None:
        """Adds words that are not in the table, with their ids."""
        columns = [(np.frombuffer(b"".join(c), kind), np.fromiter(map(len, c), np.int64, len(words)) // size) for c, kind, size in ((words, np.uint8, 1), (words.values(), "<u4", 4))]
        (letters, lengths), (ids, counts) = columns
        starts, firsts = np.cumsum(lengths) - lengths, np.cumsum(counts) - counts
        hashes = np.concatenate([self.hashes, SpanHash(letters)(starts, starts + lengths)])
        order = np.argsort(hashes, kind="stable")
        places = np.stack([starts + len(self.letters), lengths, firsts + len(self.ids), counts])
        self.hashes, self.places = hashes[order], np.concatenate([self.places, places], axis=1)[:, order]
        self.letters, self.ids = np.concatenate([self.letters, letters]), np.concatenate([self.ids, ids])

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the hashes, and which of them are there at all."""
        rows = np.searchsorted(self.hashes, hashes)
        known = rows < len(self.hashes)
        known[known] = self.hashes[rows[known]] == hashes[known]
        return rows, known

    def holds(self, rows: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> bool:
        """Whether ``rows`` are the words of ``data`` from ``start`` to ``end``, byte by byte."""
        begin, length = self.places[:2, rows]
        return np.array_equal(length, end - start) and np.array_equal(self.letters[runs(begin, length)], data[runs(start, length)])


class BpeCodec:
    """Encodes and decodes whole texts like the ``tokenizers`` library does with the same file.

    ``definition`` is the text of a tokenizer file. Special tokens in a text become their ids,
    and truncation and padding settings of the file are not used.
    """

    def __init__(self, definition: str):
        described = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merges = MergeTable(described["model"])
        self.special = [t["content"] for t in described["added_tokens"]]
        self.spelled = {i: t for t, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        self.bytes_in_tokens = (described.get("decoder") or {}).get("type") == "ByteLevel"
        if described.get("decoder") and not self.bytes_in_tokens:
            raise ValueError("only byte-level decoders are supported")
        #: Without white space in its tokens, the words of a text are encoded one by one.
        self.by_word = not self._pieces(" ") and self._pieces("a b") == self._pieces("a") + self._pieces("b")
        #: Whether A-Z count as lower case, and whether punctuation after a letter is a piece of its own.
        self.folds = self._pieces("A") == self._pieces("a")
        apart = all(self._pieces("a" + mark) == self._pieces("a") + self._pieces(mark) for mark in [*punctuation, punctuation])
        self.cuts_marks = apart and all(s[0] == "<" and s.strip(punctuation) for s in self.special)
        self.table = WordTable()
        self._words: dict[bytes, bytes] = {}  # new ones on their way to the table

    def _pieces(self, text: str) -> list[str]:
        return [piece for piece, _ in self._split(self._normalized(text))]

    def _normalized(self, text: str) -> str:
        return self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text

    def _split(self, text: str) -> list[tuple[str, tuple[int, int]]]:
        rule = self.tokenizer.pre_tokenizer
        return rule.pre_tokenize_str(text) if rule else [(text, (0, len(text)))]

    def _encode_part(self, text: str) -> list[int]:
        if any(s in text for s in self.special):
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        return list(chain.from_iterable(map(self.merges.encode, self._pieces(text))))

    def _remember(self, words: list[bytes], ids: list[list[int]]) -> None:
        flat = np.array(list(chain.from_iterable(ids)), "<u4").tobytes()
        at = 0
        for word, own in zip(words, ids, strict=True):
            self._words[word] = flat[at : (at := at + 4 * len(own))]

    def _learn(self, words: list[bytes]) -> None:
        """Encodes words not seen yet, all in one call of the splitting rules where that keeps them apart."""
        joined = b" ".join(words).decode()
        text = self._normalized(joined)
        lengths = [len(w) for w in text.split(" ")]
        if len(lengths) != len(words) or any(s in joined for s in self.special):
            for word in words:
                self._words[word] = np.array(self._encode_part(word.decode()), "<u4").tobytes()
            return
        ids: list[list[int]] = [[] for _ in words]
        k, end = 0, lengths[0]
        for piece, (start, _) in self._split(text):
            while start >= end:
                k += 1
                end += 1 + lengths[k]
            ids[k] += self.merges.encode(piece)
        self._remember(words, ids)

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if not self.by_word:
            return [np.array(self._encode_part(text), "<u4").tobytes() for text in texts]
        encoded = [text.encode() for text in texts]
        data = np.frombuffer(b"".join(encoded), np.uint8)
        part = TextSlice(0, data, np.cumsum([0, *map(len, encoded)]))
        data, start, end = self._alike(data, *part.word_spans())
        hashes, first, which = np.unique(SpanHash(data)(start, end), return_index=True, return_inverse=True)
        if len(self.table.hashes) > REMEMBERED_WORDS:
            self.table = WordTable()
        new = first[~self.table.find(hashes)[1]]
        if len(new):
            joined = data.tobytes()
            words = [joined[a:b] for a, b in zip(start[new].tolist(), end[new].tolist(), strict=True)]
            for i in range(0, len(words), 10_000):
                self._learn(words[i : i + 10_000])
            self.table.add(self._words)
            self._words = {}
        rows = self.table.find(hashes)[0][which]
        if not self.table.holds(rows, data, start, end):  # two words with one hash
            return [np.array(self._encode_part(text), "<u4").tobytes() for text in texts]
        _, _, begin, count = self.table.places[:, rows]
        ids = self.table.ids[runs(begin, count)]
        bounds = np.concatenate([[0], np.cumsum(count)])[part.per_text(start)].tolist()
        return [ids[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]

    def _alike(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Makes words that encode alike equal, so that fewer are new: A-Z in lower case, punctuation at the end as a word of its own.

        Words with a ``<`` stay as they are, since special tokens start with it.
        """

        def count(flags: np.ndarray, upto: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(flags)])
            return sums[upto] - sums[start]

        special = count(data == ord("<"), end) > 0
        if self.folds:
            kept = runs(start[special], (end - start)[special])
            data, given = LOWER[data], data
            data[kept] = given[kept]
        if not self.cuts_marks or not len(start):
            return data, start, end
        before = np.maximum.accumulate(np.where(IS_MARK[data], -1, np.arange(len(data))))  # the last byte that is no mark
        bare = np.maximum(before[end - 1] + 1, start)
        # as in PLAIN_WORD: a-z, or a letter of Latin-1 in two bytes
        after = np.append(data[1:], np.uint8(0))
        lead = (data == 0xC3) & (after >= 0x9F) & (after <= 0xBF) & (after != 0xB7)
        plain = ((data >= ord("a")) & (data <= ord("z"))) | lead
        plain[1:] |= lead[:-1]
        cut = (bare > start) & (bare < end) & ~special & (IS_ALNUM[data[bare - 1]] | (count(~plain, bare) == 0))
        ends = np.where(cut, bare, end)
        places = np.flatnonzero(cut) + 1
        return data, np.insert(start, places, bare[cut]), np.insert(ends, places, end[cut])

    def decode_stream(self, ids: Iterator[list[int]]) -> Iterator[str]:
        """The text of ids that arrive in blocks; a character split between tokens waits for its last byte."""
        spelled = self.spelled
        if not self.bytes_in_tokens:
            lead = ""
            for block in ids:
                if block:
                    yield lead + " ".join(map(spelled.__getitem__, block))
                    lead = " "
            return
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for block in ids:
            yield state.decode(b"".join(map(self._token_bytes, block)))
        yield state.decode(b"", final=True)

    @lru_cache(maxsize=1 << 17)
    def _token_bytes(self, token: int) -> bytes:
        spelled = self.spelled[token]
        known = byte_alphabet()
        return bytes(map(known.__getitem__, spelled)) if all(c in known for c in spelled) else spelled.encode()

    def decode(self, ids: bytes) -> str:
        return "".join(self.decode_stream(iter([np.frombuffer(ids, "<u4").tolist()])))


class LibraryCodec(BpeCodec):
    """Leaves merging to the ``tokenizers`` library as well. Same ids, faster for many new words."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self._bytes_spelled = {byte: letter for letter, byte in byte_alphabet().items()}
        #: Whether the splitting rules leave a word of plain letters whole, so that only merging is left to do.
        self.keeps_plain = self._pieces(PLAIN_LETTERS) == [self._spell(PLAIN_LETTERS.encode())]

    def _spell(self, word: bytes) -> str:
        return word.decode("latin-1").translate(self._bytes_spelled)

    def _encode_part(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, words: list[bytes]) -> None:
        if self.keeps_plain:
            merge, plain = self.tokenizer.model.tokenize, list(filter(PLAIN_WORD.fullmatch, words))
            self._remember(plain, [[token.id for token in merge(self._spell(word))] for word in plain])
            words = list(set(words).difference(plain))
        texts = [word.decode() for word in words]
        starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        found = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
        places = np.fromiter((start for start, _ in found.offsets), np.int64, len(found))
        cuts = (4 * np.searchsorted(places, starts)).tolist()
        ids = np.array(found.ids, "<u4").tobytes()
        self._words.update((word, ids[a:b]) for word, a, b in zip(words, cuts[:-1], cuts[1:], strict=True))


@lru_cache(maxsize=1)
def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level tokens."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def codec(definition: str, kind: type[BpeCodec] = BpeCodec) -> BpeCodec:
    """One codec for each Python worker, which keeps what it remembers from task to task."""
    return kind(definition)


def _forget() -> None:
    codec.cache_clear()
    BpeCodec._token_bytes.cache_clear()
    gc.collect()


_forgetting = Timer(IDLE_SECONDS, _forget)


@contextmanager
def worker_codec(definition: str, kind: type[BpeCodec] = BpeCodec) -> Iterator[BpeCodec]:
    """This worker's :func:`codec` for one task. Tasks of other operators that follow get its memory back."""
    global _forgetting
    _forgetting.cancel()
    try:
        yield codec(definition, kind)
    finally:
        _forgetting = Timer(IDLE_SECONDS, _forget)
        _forgetting.daemon = True
        _forgetting.start()


def tokenizer_definition(path: str | None = None) -> str:
    """The text of a tokenizer file, by default the word tokenizer in the folder ``TOKENIZER_DIR``.

    It is read once on the driver and sent with the tasks; executors need no copy of the file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, definition: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The ids of every text: the id column, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with worker_codec(definition) as own:
            for batch in batches:
                for first, texts in text_runs(batch.column(1)):
                    ids = own.encode_all(texts)
                    sizes = pa.array([len(x) // 4 for x in ids], pa.int64())
                    yield pa.record_batch([batch.column(0).slice(first, len(texts)), sizes, pa.array(ids, pa.binary())], names)

    names = ["id", "n_tokens", "ids"]
    given = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    kind = given.schema["id"].dataType.simpleString()
    return given.mapInArrow(encode, f"id {kind}, n_tokens long, ids binary").withColumnRenamed("id", id_column)


def decode_ids(tokens: DataFrame, definition: str, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """The text of every row of ids as :func:`encode_texts` gives them: the id column and ``text``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with worker_codec(definition) as own:
            for batch in batches:
                for i, ids in enumerate(batch.column(1)):
                    yield pa.record_batch([batch.column(0).slice(i, 1), pa.array([own.decode(ids.as_py() or b"")])], ["id", "text"])

    given = tokens.select(tokens[id_column].alias("id"), tokens[ids_column].alias("ids"))
    kind = given.schema["id"].dataType.simpleString()
    return given.mapInArrow(decode, f"id {kind}, text string").withColumnRenamed("id", id_column)


def round_trip_digests(docs: DataFrame, definition: str) -> DataFrame:
    """Encodes every text and decodes its ids again, keeping only digests of both.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by one
    space) and ``decoded_sha256`` (of the decoded text in UTF-8). Ids and texts stay in
    the task that makes them, so nothing of their size is moved.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with worker_codec(definition) as own:
            decimal = [str(i) for i in range(max(own.spelled) + 1)]
            for batch in batches:
                for first, texts in text_runs(batch.column(1)):
                    sizes, of_ids, of_texts = [], [], []
                    for raw in own.encode_all(texts):
                        ids = np.frombuffer(raw, "<u4").tolist()
                        sizes.append(len(ids))
                        of_ids.append(hashlib.sha256(" ".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                        decoded = hashlib.sha256()
                        for part in own.decode_stream(ids[i : i + 65536] for i in range(0, len(ids), 65536)):
                            decoded.update(part.encode())
                        of_texts.append(decoded.hexdigest())
                    columns = [batch.column(0).slice(first, len(texts)), pa.array(sizes, pa.int64()), pa.array(of_ids), pa.array(of_texts)]
                    yield pa.record_batch(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_decode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes all documents, decodes them again and returns digests of both sides."""
    return round_trip_digests(read_table(spark, tables_dir, "documents"), tokenizer_definition())
