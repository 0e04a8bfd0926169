"""Remove passages that already occur earlier in the corpus.

Texts are packed into shards of about one megabyte. To find where passages recur, each window
of ``WINDOW`` words names its phrase of smallest hash. Equal windows name the same phrase, so only
windows around a phrase named in two places can recur, and about one phrase in seven words is
compared instead of every window. An Aho-Corasick automaton per shard, compiled from the recurring
phrases that the shard holds, then finds every place where one occurs. The windows around these
places are compared across shards, and each learns which of its windows start earlier elsewhere.

Windows are equal when their 64-bit hashes are: among a hundred million different windows, one
pair in about four thousand such corpora is confused.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.shards import map_shards, pack_shards
from martkit.llm.words import hash_windows, hash_words

WINDOW = 20
PHRASE = 8
#: Hashes that are compared in one group.
GROUP_HASHES = 500_000


def _longs(values: np.ndarray) -> pa.Array:
    """One list that holds all values."""
    return pa.array([values.view(np.int64)], pa.list_(pa.int64()))


def named_phrases(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and place of the phrases that windows name; a phrase named twice comes once."""
    phrases = np.full(len(words), np.iinfo(np.uint64).max)
    hashes, at = hash_windows(words, bounds, PHRASE)
    phrases[at] = hashes
    _, starts = hash_windows(words, bounds, WINDOW)
    if not len(starts):
        return hashes[:0], at[:0]
    least, place = phrases[starts], starts.copy()
    for step in range(1, WINDOW - PHRASE + 1):
        other = phrases[starts + step]
        smaller = other < least
        least[smaller] = other[smaller]
        place[smaller] = starts[smaller] + step
    place = np.unique(place)
    return phrases[place], place


def _split(row: pa.RecordBatch, hashes: np.ndarray, docs: np.ndarray, groups: int) -> Iterator[pa.RecordBatch]:
    """Send hashes to the groups that compare them."""
    group = (hashes >> np.uint64(20)) % np.uint64(groups)
    order = np.argsort(group, kind="stable")
    numbers, starts = np.unique(group[order], return_index=True)
    for number, part in zip(numbers.tolist(), np.split(order, starts[1:])):
        yield pa.RecordBatch.from_arrays(
            [row.column("shard"), pa.array([number]), _longs(hashes[part]), _longs(docs[part])],
            ["shard", "group", "hashes", "docs"],
        )


SENT = "shard long, group long, hashes array<long>, docs array<long>"


def _compare(sent: DataFrame, first_stays: bool) -> DataFrame:
    """Per shard, the hashes that other shards sent too; if ``first_stays``, only those that
    another shard sent with an earlier document."""

    def run(table: pa.Table) -> pa.Table:
        hashes = table.column("hashes").combine_chunks()
        counts = pc.list_value_length(hashes).to_numpy(zero_copy_only=False)
        values = hashes.flatten().to_numpy(zero_copy_only=False)
        docs = table.column("docs").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        shard = np.repeat(table.column("shard").to_numpy(), counts)
        order = np.lexsort((shard, docs, values))
        same = values[order][1:] == values[order][:-1]
        found = np.zeros(len(values), bool)
        found[order[1:]] = same
        if not first_stays:
            found[order[:-1]] |= same
        ends = np.cumsum(counts)
        kept = np.diff(np.r_[0, np.cumsum(found)][np.r_[0, ends]])
        lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(kept)].astype(np.int32)), pa.array(values[found]))
        out = pa.Table.from_arrays([table.column("shard"), lists], ["shard", "hashes"])
        return out.filter(pa.array(kept > 0))

    compared = sent.groupBy("group").applyInArrow(run, "shard long, hashes array<long>")
    return compared.groupBy("shard").agg(F.flatten(F.collect_list("hashes")).alias("found"))


def _found(row: pa.RecordBatch) -> np.ndarray:
    """Sorted hashes that the comparison returned for a shard."""
    values = row.column("found").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return np.sort(values.view(np.uint64))


def _is_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def places_of(words: np.ndarray, bounds: np.ndarray, phrases: np.ndarray) -> np.ndarray:
    """First words of all occurrences of phrases, given by one place of each.

    Every distinct word becomes one character, so that the automaton steps from word to word. A
    character between texts keeps matches within them.
    """
    _, numbers = np.unique(words, return_inverse=True)
    letters = 1 + numbers % 0x10F000  # beyond that many different words some share a letter
    letters = np.where(letters >= 0xD800, letters + 0x800, letters).astype(np.uint32)
    shift = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    text = np.zeros(len(words) + len(bounds), np.uint32)
    text[np.arange(len(words)) + shift] = letters
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    spelled = letters[phrases[:, None] + np.arange(PHRASE)].astype("<u4").tobytes().decode("utf-32-le")
    for at in range(0, len(spelled), PHRASE):
        automaton.add_word(spelled[at : at + PHRASE])
    automaton.make_automaton()
    ends = np.fromiter((end for end, _ in automaton.iter(text.astype("<u4").tobytes().decode("utf-32-le"))), np.int64)
    owner = np.searchsorted(bounds[1:] + np.arange(len(bounds) - 1), ends, side="right")
    return ends - owner - PHRASE + 1


def _doc_numbers(docs: pa.Table) -> np.ndarray:
    return pc.fill_null(docs.column("doc_id").cast(pa.int64()), np.iinfo(np.int64).min).to_numpy()


def _first_places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes and where each occurs first."""
    return np.unique(hashes, return_index=True)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove every word inside a window of 20 words that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or before it in the same document; of
    rows with the same id, one counts as the earlier. Windows are compared as they stand in
    the input. Words end at ASCII white space.

    Returns ``doc_id``, ``text`` (the kept words with single spaces), ``n_words`` and
    ``n_removed``. Null and blank texts give an empty text and texts of fewer than 20 words lose
    nothing; an empty table gives an empty result, and other columns are ignored.
    """
    shards = pack_shards(docs.select("doc_id", "text"), "passage-shards")
    total = shards.agg(F.sum("bytes")).first()[0] or 0
    groups = max(8, int(total / 6 / 7) // GROUP_HASHES)

    def name(row: pa.RecordBatch, docs: pa.Table) -> Iterator[pa.RecordBatch]:
        words, bounds = hash_words(docs.column("text").combine_chunks())
        phrases = np.unique(named_phrases(words, bounds)[0])
        yield from _split(row, phrases, np.zeros(len(phrases), np.int64), groups)

    recurring = _compare(map_shards(shards, name, SENT), first_stays=False)

    def locate(row: pa.RecordBatch, docs: pa.Table) -> Iterator[pa.RecordBatch]:
        words, bounds = hash_words(docs.column("text").combine_chunks())
        phrases, place = named_phrases(words, bounds)
        distinct, first = _first_places(phrases)
        patterns = place[first[_is_in(distinct, _found(row))]]
        if not len(patterns):
            return
        hashes, starts = hash_windows(words, bounds, WINDOW)
        near = np.zeros(len(words) + 1, np.int64)
        places = places_of(words, bounds, patterns)
        np.add.at(near, np.maximum(places - (WINDOW - PHRASE), 0), 1)
        np.add.at(near, places + 1, -1)
        around = np.cumsum(near)[starts] > 0
        distinct, first = _first_places(hashes[around])
        owner = np.searchsorted(bounds, starts[around][first], side="right") - 1
        yield from _split(row, distinct, _doc_numbers(docs)[owner], groups)

    located = map_shards(shards.join(recurring, "shard"), locate, SENT)
    earlier = _compare(located, first_stays=True)

    def remove(row: pa.RecordBatch, docs: pa.Table) -> Iterator[pa.RecordBatch]:
        texts = pc.fill_null(docs.column("text").combine_chunks(), "")
        words, bounds = hash_words(texts)
        hashes, starts = hash_windows(words, bounds, WINDOW)
        again = np.ones(len(hashes), bool)
        again[_first_places(hashes)[1]] = False
        again |= _is_in(hashes, _found(row))
        cover = np.zeros(len(words) + 1, np.int64)
        cover[starts[again]] += 1
        cover[starts[again] + WINDOW] -= 1
        kept = np.cumsum(cover)[:-1] == 0
        pieces = pc.ascii_split_whitespace(texts).flatten()
        pieces = pieces.filter(pc.not_equal(pieces, "")).filter(pa.array(kept))
        left = np.r_[0, np.cumsum(kept)][bounds]
        lists = pa.ListArray.from_arrays(pa.array(left.astype(np.int32)), pieces)
        yield pa.RecordBatch.from_arrays(
            [
                docs.column("doc_id").combine_chunks(), pc.binary_join(lists, " "),
                pa.array(np.diff(bounds)), pa.array(np.diff(bounds) - np.diff(left)),
            ],
            ["doc_id", "text", "n_words", "n_removed"],
        )

    return map_shards(
        shards.join(earlier, "shard", "left"), remove, "doc_id long, text string, n_words long, n_removed long"
    )
