"""Byte-pair encoding with a segment tree over adjacent pair ranks, and its decoding.

The tree's root names the leftmost pair of lowest rank. Merging it changes at
most three leaves, each updated along one path to the root, until no pair of the
word can merge. Trees of many words are held in one array and advance together.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from tokenizers import Regex, normalizers, pre_tokenizers

WORD = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
STRETCH = r"[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"
SEPARATORS = re.compile("[\x1c-\x1f]")
# Without U+0130, which lowers to two characters.
LATIN_WORD = re.compile("([A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0131-\u024f]+)([!.,;:?]*)").fullmatch
WORD_END = "</w>"
_NONE = np.iinfo(np.int64).max
_WORDS_AT_ONCE = 16384
_CHARACTERS_AT_ONCE = 1_000_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


@dataclass
class Vocabulary:
    """Merges and tokens of a lower-casing byte-level BPE with word ends."""

    tokens: np.ndarray  # text of each id
    inner: np.ndarray  # id of each byte inside a word
    final: np.ndarray  # id of each byte at the end of a word
    pairs: np.ndarray  # left * number of tokens + right, ascending
    ranks: np.ndarray  # rank of each pair
    merged: np.ndarray  # resulting id by rank
    special: dict[str, int]

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a tokenizers JSON file; tasks get the result, not the path."""
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        ids, special = data["model"]["vocab"], {t["content"]: t["id"] for t in data["added_tokens"]}
        everything = {**ids, **special}
        tokens = np.empty(max(everything.values()) + 1, dtype=object)
        tokens[list(everything.values())] = list(everything)
        merges = data["model"]["merges"]
        keys = np.array([ids[a] * len(tokens) + ids[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(keys)
        symbols = byte_symbols()
        return cls(tokens, np.array([ids[s] for s in symbols], np.int64),
                   np.array([ids[s + WORD_END] for s in symbols], np.int64), keys[order], order,
                   np.array([ids[a + b] for a, b in merges], np.int64), special)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or a value above all ranks."""
        wanted = left * len(self.tokens) + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where((self.pairs[at] == wanted) & (left >= 0) & (right >= 0), self.ranks[at], _NONE)


def merge_words(words: list[bytes], width: int, vocabulary: Vocabulary) -> list[np.ndarray]:
    """Token ids of each word; ``width`` is a power of two no word is longer than."""
    n = len(words)
    sizes = np.fromiter(map(len, words), np.int64, n)
    column = np.arange(width)
    inside = column < sizes[:, None]
    symbol = np.full((n, width + 2), -1, np.int64)  # position -1 and width: no symbol
    values = np.frombuffer(b"".join(words), np.uint8)
    symbol[:, :width][inside] = vocabulary.inner[values]
    symbol[np.arange(n), sizes - 1] = vocabulary.final[values[np.cumsum(sizes) - 1]]
    following = np.tile(np.arange(1, width + 3), (n, 1))
    previous = np.tile(np.arange(-1, width + 1), (n, 1))

    def leaf(left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        ranks = vocabulary.rank(left, right)
        return np.where(ranks == _NONE, _NONE, ranks * width + at)

    tree = np.empty((n, 2 * width), np.int64)
    tree[:, width:] = leaf(symbol[:, :width], symbol[:, 1:width + 1], column)
    for level in range(width.bit_length() - 2, -1, -1):
        low, high = 1 << level, 2 << level
        np.minimum(tree[:, 2 * low:2 * high:2], tree[:, 2 * low + 1:2 * high:2], out=tree[:, low:high])

    rows = np.flatnonzero(tree[:, 1] < _NONE)
    while len(rows):
        root = tree[rows, 1]
        at, new = root % width, vocabulary.merged[root // width]
        gone = following[rows, at]
        after, before = following[rows, gone], previous[rows, at]
        symbol[rows, at], symbol[rows, gone] = new, -1
        following[rows, at] = after
        previous[rows, after] = at
        has_left = before >= 0
        changed = [(rows, at, leaf(new, symbol[rows, after], at)),
                   (rows, gone, np.full(len(rows), _NONE)),
                   (rows[has_left], before[has_left],
                    leaf(symbol[rows[has_left], before[has_left]], new[has_left], before[has_left]))]
        for row, position, value in changed:
            node = position + width
            tree[row, node] = value
            for _ in range(width.bit_length() - 1):
                node = node >> 1
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
        rows = rows[tree[rows, 1] < _NONE]
    kept = symbol[:, :width] >= 0
    return np.split(symbol[:, :width][kept], np.cumsum(kept.sum(axis=1))[:-1])


def encode_words(words: list[str], vocabulary: Vocabulary) -> list[np.ndarray]:
    """Token ids of each word, in order. Words of similar length share their arrays."""
    data = [w.encode() for w in words]
    groups = defaultdict(list)
    for i, word in enumerate(data):
        groups[max(2, 1 << (len(word) - 1).bit_length())].append(i)
    out: list[np.ndarray] = [None] * len(words)
    for width, members in groups.items():
        step = max(1, _WORDS_AT_ONCE * 16 // width)
        for start in range(0, len(members), step):
            part = members[start:start + step]
            for i, ids in zip(part, merge_words([data[i] for i in part], width, vocabulary)):
                out[i] = ids
    return out


def _word_finder(vocabulary: Vocabulary) -> Callable[[str], list[str]]:
    """Function that splits a stretch without white space into lower-case words and special tokens.

    The tokenizer library's own normaliser and patterns are used, so that both
    agree on what a letter is; Latin words with common marks behind them need neither.
    """
    normal = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()]).normalize_str
    split = pre_tokenizers.Split(Regex(WORD), "removed", invert=True).pre_tokenize_str
    special = re.compile("(" + "|".join(map(re.escape, vocabulary.special)) + ")")

    def find(stretch: str) -> list[str]:
        if simple := LATIN_WORD(stretch):
            return [part for part in (simple[1].lower(), simple[2]) if part]
        if not vocabulary.special or not special.search(stretch):
            return [word for word, _ in split(normal(stretch))]
        # Odd parts are special tokens, marked by a leading blank that no word has.
        return [w for i, part in enumerate(special.split(stretch))
                for w in ([" " + part] if i % 2 else [word for word, _ in split(normal(part))])]

    return find


class _Numbered(dict):
    """Gives each new key the next number."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


def _look_up(rows: list[list[str]], numbers: _Numbered) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all items of all rows, and each row's length."""
    found = [np.fromiter(map(numbers.__getitem__, row), np.int64, len(row)) for row in rows]
    return np.concatenate([np.empty(0, np.int64), *found]), np.fromiter(map(len, rows), np.int64, len(rows))


def _replace(items: np.ndarray, row_sizes: np.ndarray, flat: np.ndarray,
             sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace each item by its stretch of ``flat``; returns the values and each row's new length."""
    starts, lengths = (np.cumsum(sizes) - sizes)[items], sizes[items]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    values = flat[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], lengths)]
    return values, np.diff(ends[np.concatenate([[0], np.cumsum(row_sizes)])])


def encode_texts(texts: list[str | None], vocabulary: Vocabulary) -> pa.ListArray:
    """Token ids of each text. Each distinct stretch is split once and each distinct word merged once."""
    # str.split() also splits at the four ASCII separators, which are symbols here.
    stretches, words = _Numbered(), _Numbered()
    items, row_sizes = _look_up(
        [re.findall(STRETCH, t) if SEPARATORS.search(t) else t.split() for t in (t or "" for t in texts)], stretches)
    word_items, stretch_sizes = _look_up(list(map(_word_finder(vocabulary), stretches)), words)
    plain = [w for w in words if w[0] != " "]
    merged = iter(encode_words(plain, vocabulary))
    ids = [next(merged) if w[0] != " " else np.array([vocabulary.special[w[1:]]]) for w in words]
    flat = np.concatenate([np.empty(0, np.int64), *ids]).astype(np.int32)
    by_stretch = _replace(word_items, stretch_sizes, flat, np.fromiter(map(len, ids), np.int64, len(ids)))
    values, sizes = _replace(items, row_sizes, *by_stretch)
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(values))


def decode_ids(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.StringArray:
    """Token texts joined by blanks, word ends and byte symbols as they are in the vocabulary."""
    tokens = vocabulary.tokens[ids.flatten().to_numpy(zero_copy_only=False)]
    bounds = np.cumsum([0, *ids.value_lengths().to_numpy(zero_copy_only=False)])
    return pa.array([" ".join(tokens[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.string())


def _parts(texts: pa.Array) -> Iterator[pa.Array]:
    """Stretches of a batch with a bounded number of characters, or one text each."""
    sizes = np.cumsum(np.nan_to_num(pc.binary_length(texts).to_numpy(zero_copy_only=False)))
    start = 0
    while start < len(texts):
        done = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, done + _CHARACTERS_AT_ONCE, "right")))
        yield texts.slice(start, end - start)
        start = end


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of each whole text. Null and empty texts have no tokens."""
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        parts = [encode_texts(part.to_pylist(), vocabulary) for part in _parts(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return docs.withColumn(ids, encode(F.col(text)))


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text that each row's token ids stand for; no ids give an empty text."""
    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        return decode_ids(rows, vocabulary)

    return encoded.withColumn(text, decode(F.coalesce(F.col(ids), F.array().cast("array<int>"))))


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "ids",
                      decoded: str = "decoded") -> DataFrame:
    """Add the token ids and the text they decode to, in one pass.

    Each text is handled by one Python worker, where two steps would hold two
    workers and the ids twice. Results leave the worker part by part, so it never
    holds those of a whole batch. Null and empty texts have no tokens and decode
    to an empty text; repeated rows get equal results, an empty table stays empty.
    Existing columns named ``ids`` or ``decoded`` are replaced.
    """
    kept = [c for c in docs.columns if c not in (ids, decoded)]
    schema = StructType([*(docs.schema[c] for c in kept), StructField(ids, ArrayType(IntegerType())),
                         StructField(decoded, StringType())])

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in _parts(batch.column(batch.schema.get_field_index(text))):
                found = encode_texts(part.to_pylist(), vocabulary)
                rows = batch.slice(start, len(part)).select(kept)
                yield pa.record_batch([*rows.columns, found, decode_ids(found, vocabulary)], schema.names)
                start += len(part)

    return docs.mapInArrow(both, schema)
