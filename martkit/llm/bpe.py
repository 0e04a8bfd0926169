"""Byte-pair encoding and decoding with a published vocabulary.

A text is split into words as the vocabulary's own tokenizer splits it, and each distinct
word of a batch is encoded once. The ranks of a word's adjacent symbol pairs are the leaves of
a segment tree; its root holds the leftmost pair of lowest rank. That pair is merged, the
leaves around it change, and their paths to the root are recomputed, until no pair can be
merged. Trees of words of similar length lie side by side in one array, so one step advances
all of them.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame

from martkit.llm.batches import map_texts

NONE = np.iinfo(np.int64).max


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the others for characters from 256 on.
    """
    kept = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    other = iter(range(256, 512))
    return [chr(b) if b in kept else chr(next(other)) for b in range(256)]


class Vocabulary:
    """Tokens, merges and special tokens of a byte-level BPE file with word-end symbols."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        ids, suffix = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (1 + max(*ids.values(), *self.special.values()))
        for token, i in (*ids.items(), *self.special.items()):
            self.tokens[i] = token
        symbols = byte_symbols()
        self.inner = np.array([ids[s] for s in symbols])
        self.final = np.array([ids[s + suffix] for s in symbols])
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = np.array([(ids[a] << 32) | ids[b] for a, b in merges])
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([ids[a + b] for a, b in merges])

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each symbol pair, or ``NONE`` where the pair has no merge."""
        ranks = np.full(left.shape, NONE)
        both = (left >= 0) & (right >= 0)
        pair = (left[both] << 32) | right[both]
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        ranks[both] = np.where(self.pairs[at] == pair, self.ranks[at], NONE)
        return ranks


def _merge_all(vocabulary: Vocabulary, symbols: np.ndarray) -> np.ndarray:
    """Encode words of at most ``width`` symbols, one per row, padded with -1.

    ``symbols`` is changed in place: merged symbols stand at the place of their first part,
    and the places of the other parts become -1.
    """
    n, width = symbols.shape
    rows = np.arange(n)
    # One more column stands for "no neighbour".
    symbols = np.concatenate([symbols, np.full((n, 1), -1)], axis=1)
    after = np.tile(np.minimum(np.arange(1, width + 2), width), (n, 1))
    before = np.tile(np.r_[width, np.arange(width)], (n, 1))
    tree = np.full((n, 2 * width), NONE)

    def leaf(row, at):
        """Key of the pair that starts at ``at``: rank first, then place."""
        rank = vocabulary.rank(symbols[row, at], symbols[row, after[row, at]])
        return np.where(rank == NONE, NONE, rank * width + at)

    def climb(row, at):
        node = (at + width) >> 1
        while node[0]:
            tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
            node = node >> 1

    tree[:, width:] = leaf(rows[:, None], np.arange(width))
    level = width
    while level := level >> 1:
        tree[:, level : 2 * level] = tree[:, 2 * level : 4 * level].reshape(n, level, 2).min(axis=2)
    while len(rows := rows[tree[rows, 1] != NONE]):
        best = tree[rows, 1]
        at = best % width
        gone = after[rows, at]
        far = after[rows, gone]
        symbols[rows, at] = vocabulary.merged[best // width]
        symbols[rows, gone] = -1
        after[rows, at] = far
        before[rows, far] = at
        tree[rows, width + at] = leaf(rows, at)
        tree[rows, width + gone] = NONE
        climb(rows, gone)
        climb(rows, at)
        previous = before[rows, at]
        has = previous < width
        if has.any():
            row, at = rows[has], previous[has]
            tree[row, width + at] = leaf(row, at)
            climb(row, at)
    return symbols[:, :width]


def encode_words(vocabulary: Vocabulary, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of each word: all ids in a row, and where each word's ids begin and end."""
    data = words.cast(pa.large_binary())
    lengths = pc.binary_length(data).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    joined = np.frombuffer(b"".join(data.to_pylist()), np.uint8)
    widths = 1 << np.ceil(np.log2(np.maximum(lengths, 2))).astype(int)
    counts = np.zeros(len(words), np.int64)
    done = []
    for width in np.unique(widths):
        group = np.flatnonzero(widths == width)
        for rows in np.array_split(group, max(1, len(group) * int(width) // 500_000)):
            place = np.arange(width)
            inside = place < lengths[rows, None]
            at = np.where(inside, starts[rows, None] + place, 0)
            last = place == lengths[rows, None] - 1
            symbols = np.where(last, vocabulary.final[joined[at]], vocabulary.inner[joined[at]])
            symbols = _merge_all(vocabulary, np.where(inside, symbols, -1))
            counts[rows] = (symbols >= 0).sum(axis=1)
            done.append((rows, symbols[symbols >= 0]))
    ends = np.cumsum(counts)
    ids = np.empty(int(ends[-1]) if len(ends) else 0, np.int64)
    for rows, found in done:
        ids[ranges(ends[rows] - counts[rows], counts[rows])] = found
    return ids, np.r_[0, ends]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of every range, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


#: Marks that stand for special tokens and piece ends (see ``split_pieces``), runs of letters,
#: single numerals, contractions, and runs of anything else but white space.
WORDS = regex.compile(
    r"\t+\r|\n|\p{L}+|\p{N}|'(?:s|t|re|ve|m|ll|d)"
    r"|[^\p{L}\p{N}\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"
)


def split_pieces(pieces: list[str], special: list[str]) -> list[str]:
    """Words of all pieces in the vocabulary's normal form, with a line feed after each piece.

    Pieces hold no ASCII white space, so it can mark things: special token number i becomes
    i + 1 tabs and a carriage return, which normalisation leaves alone.
    """
    text = "\n".join([*pieces, ""])
    for i, token in enumerate(special):
        text = text.replace(token, "\t" * (i + 1) + "\r")
    if not text.isascii():
        # Each capital is lowered on its own, a final sigma like any other.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
    return WORDS.findall(text.lower())


class Encoder:
    """Encodes batches of texts and remembers the pieces that it has met.

    A piece is a run of characters between ASCII white space, which no token crosses. Each
    task starts with an empty memory, and forgets it beyond ``most`` pieces.
    """

    def __init__(self, vocabulary: Broadcast, most: int = 500_000):
        self.vocabulary, self.most = vocabulary, most
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.empty(0, "<u4")
        self.ends = np.zeros(1, np.int64)

    def learn(self, pieces: list[str]) -> None:
        vocabulary = self.vocabulary.value
        words = pa.array(split_pieces(pieces, list(vocabulary.special)), pa.large_string())
        coded = words.dictionary_encode()
        ids, bounds = encode_words(vocabulary, coded.dictionary)
        lengths = np.diff(bounds)
        piece_end = pc.index(coded.dictionary, "\n").as_py()
        lengths[piece_end] = 0
        for i, token in enumerate(vocabulary.special.values()):
            at = pc.index(coded.dictionary, "\t" * (i + 1) + "\r").as_py()
            if at >= 0:
                ids[bounds[at]], lengths[at] = token, 1
        used = coded.indices.to_numpy()
        flat = ids[ranges(bounds[:-1][used], lengths[used])]
        after_piece = np.cumsum(lengths[used])[used == piece_end]
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
        self.ends = np.r_[self.ends, self.ends[-1] + after_piece]
        self.ids = np.r_[self.ids, flat.astype("<u4")]

    def __call__(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = pc.fill_null(batch.column("text").cast(pa.large_string()), "")
        lists = pc.ascii_split_whitespace(texts)
        coded = lists.flatten().dictionary_encode()
        pieces = coded.dictionary.to_pylist()
        if len(self.known) > self.most:
            self.forget()
        if new := [p for p in pieces if p not in self.known]:
            self.learn(new)
        place = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
        used = place[coded.indices.to_numpy()]
        lengths = self.ends[used + 1] - self.ends[used]
        flat = self.ids[ranges(self.ends[used], lengths)]
        after = np.r_[0, np.cumsum(lengths)]
        counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
        offsets = after[np.r_[0, np.cumsum(counts)]] * 4
        tokens = pa.Array.from_buffers(
            pa.large_binary(), len(texts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(flat)]
        )
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), tokens.cast(pa.binary())], ["doc_id", "token_ids"]
        )


def encode(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Token ids of every whole text.

    Returns ``doc_id`` and ``token_ids``, the ids as little-endian unsigned 32-bit integers,
    the layout of common token files. Null and blank texts have no ids. Rows stay rows,
    repeated ones included; an empty table gives an empty result, and other columns are
    ignored. The vocabulary is a file of fixed size that the tasks get as a broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(vocabulary_path))
    kind = dict(docs.dtypes)["doc_id"]
    return map_texts(docs.select("doc_id", "text"), Encoder(shared), f"doc_id {kind}, token_ids binary")


def decode(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """Write each row's ``token_ids`` out as tokens with a space between them.

    Adds ``decoded`` to ``doc_id`` and ``token_ids``. Word-end marks stay visible, as this
    kind of vocabulary names no decoder that would remove them. Null ids give an empty text.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(Vocabulary(vocabulary_path).tokens)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        column = pc.fill_null(batch.column("token_ids"), b"")
        sizes = pc.binary_length(column).to_numpy(zero_copy_only=False) // 4
        ids = np.frombuffer(b"".join(column.to_pylist()), "<u4")
        tokens = pa.array(shared.value, pa.string()).take(pa.array(ids))
        lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32)), tokens)
        return pa.RecordBatch.from_arrays(
            [*batch.columns, pc.binary_join(lists, " ")], [*batch.schema.names, "decoded"]
        )

    kind = dict(encoded.dtypes)["doc_id"]
    return map_texts(
        encoded.select("doc_id", "token_ids"), run, f"doc_id {kind}, token_ids binary, decoded string", "token_ids"
    )
