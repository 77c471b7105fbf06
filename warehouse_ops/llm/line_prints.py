"""SimHash fingerprints of the lines of texts, computed on the UTF-8 bytes of a batch at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from .words import hash_runs, mix, powers, slices, utf8

#: What separates words, besides line ends: blanks, punctuation and digits.
BREAKS = " \t\r!\"#$%&'()*+,-./0123456789:;<=>?@[\\]^_`{|}~"
#: Code points of scripts without blanks between words; each character counts as a word.
UNSPACED = ((0xE00, 0xEFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0x20000, 0x3FFFF))
#: A block needs so many words: fewer are shared by too many lines.
BLOCK_WORDS = 3
#: Dealt blocks with fewer letters are light: "the", "of" and "and" alone are shared by a share of all lines, and
#: comparing those with each other would grow with the square of the corpus. A light block counts together with
#: one of the line's longer words from another block, for each of so many.
BLOCK_LETTERS, LONGER_LETTERS, LONGER_WORDS = 15, 5, 4
#: A character of a script that spends three bytes or more on it tells as much as so many letters.
CHARACTER_LETTERS = 5
#: Lines of up to so many distinct words have a fingerprint for each word left out.
SHORT_WORDS = 14
#: How words are dealt: number of blocks, the hash bit that tells the block, and the least and most distinct
#: words of such lines. Near copies may lie on both sides of a bound, so the ranges overlap.
DEALS = ((4, 38, 9, 25), (4, 36, 9, 25), (8, 37, 20, None))
#: Longer lines of one or two words are compared by runs of three bytes and not by single ones.
LONG_WORD = 20
#: Bytes of text worked on at once.
SLICE_BYTES = 500_000
#: Of more words, a block takes those with the smallest hashes, which near copies share.
BLOCK_MOST = 15

SCHEMA = "row long, at int, line long, blocks array<long>"
_FIELDS = pa.schema([("row", pa.int64()), ("at", pa.int32()), ("line", pa.int64()), ("blocks", pa.list_(pa.int64()))])

_IN_WORD = np.ones(256, bool)
_IN_WORD[np.frombuffer((BREAKS + "\n").encode(), np.uint8)] = False
#: Twelve counters of five bits.
_COUNTERS = np.uint64(sum(1 << 5 * k for k in range(12)))
#: Features keep 40 bits, so that a line's number fits above them and one sort orders both.
_FEATURE_BITS = 40
#: The lowest of them hold the word's letters, up to 15.
_LETTERS = np.uint64(15)
_LINES_AT_ONCE = 1 << (64 - _FEATURE_BITS - 1)


def _single_characters(data: np.ndarray) -> np.ndarray:
    """Positions at which a character of an unspaced script starts or has just ended."""
    lead = np.flatnonzero(data >= 0xE0)
    if not len(lead):
        return lead
    size = np.where(data[lead] >= 0xF0, 4, 3)
    code = data[lead].astype(np.int64) & np.where(size == 4, 7, 15)
    for k in (1, 2, 3):
        following = data[np.minimum(lead + k, len(data) - 1)].astype(np.int64) & 63
        code = np.where(k < size, code << 6 | following, code)
    alone = np.zeros(len(lead), bool)
    for low, high in UNSPACED:
        alone |= (code >= low) & (code <= high)
    return np.concatenate((lead[alone], (lead + size)[alone]))


def _words(data: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes within words, where each word starts among them, and where it starts in ``data``."""
    inside = _IN_WORD[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = np.concatenate((texts[:-1], _single_characters(data)))
    edges = edges[edges < len(data)]
    starts[edges] = inside[edges]
    at = np.flatnonzero(starts)
    return data[inside], np.flatnonzero(starts[inside]), at


def _majority(votes: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The 60 bits that more than half of ``n`` hashes have; ``votes`` has five rows of counters."""
    bits = np.zeros(len(n), np.uint64)
    enough = (15 - n // 2).astype(np.uint64) * _COUNTERS
    for k in range(5):
        # more than half of the votes carry into the fifth bit of a counter
        bits |= ((votes[k] + enough) >> np.uint64(4) & _COUNTERS) << np.uint64(k)
    return bits


def _fingerprints(line: np.ndarray, feature: np.ndarray, n_lines: int) -> tuple[np.ndarray, np.ndarray]:
    """``(line, block)`` of every block of the fingerprints; ``line`` and ``feature`` are sorted and distinct."""
    n = np.bincount(line, minlength=n_lines)
    hashes = mix(feature + np.uint64(1))
    ballots = np.stack([hashes >> np.uint64(k) & _COUNTERS for k in range(5)])
    letters = (feature & _LETTERS).astype(np.int64)
    lines, blocks = [], []

    def vote(chosen: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Counters, sizes, first places and letters of the groups in which ``line`` and ``part`` are equal."""
        where = np.flatnonzero(chosen)
        key = line[where] * 8 + part[where]
        order = np.argsort(key, kind="stable")
        where, key = where[order], key[order]
        first = np.flatnonzero(np.diff(key, prepend=-1))
        sizes = np.diff(np.append(first, len(where)))
        where = where[np.arange(len(where)) - np.repeat(first, sizes) < BLOCK_MOST]
        sizes = np.minimum(sizes, BLOCK_MOST)
        first = np.cumsum(sizes) - sizes
        return np.add.reduceat(ballots[:, where], first, axis=1), sizes, where[first], np.add.reduceat(letters[where], first)

    def add(votes: np.ndarray, sizes: np.ndarray, owners: np.ndarray) -> None:
        whole = sizes >= BLOCK_WORDS
        lines.append(owners[whole])
        blocks.append(_majority(votes[:, whole], sizes[whole]))

    def add_light(bits: np.ndarray, owners: np.ndarray, own: np.ndarray, part: np.ndarray) -> None:
        """Add the light blocks ``bits`` of the parts ``own``, each with longer words of other parts."""
        wanted = np.zeros(n_lines, bool)
        wanted[owners] = True
        longer = np.flatnonzero(wanted[line] & (letters >= LONGER_LETTERS))
        longer = longer[np.lexsort((hashes[longer], line[longer]))]
        begin, end = (np.searchsorted(line[longer], owners, side) for side in ("left", "right"))
        lines.append(owners[begin == end])
        blocks.append(bits[begin == end])
        for k in range(LONGER_WORDS):
            there = np.flatnonzero(begin + k < end)
            word = longer[begin[there] + k]
            other = part[word] != own[there]
            lines.append(owners[there[other]])
            blocks.append(mix(bits[there[other]] ^ hashes[word[other]]))

    size = n[line]
    short = (size >= BLOCK_WORDS) & (size <= SHORT_WORDS)
    if short.any():
        votes, sizes, at, _ = vote(short, np.zeros(len(line), np.int64))
        add(votes, sizes, line[at])
        add(np.repeat(votes, sizes, axis=1) - ballots[:, short], np.repeat(sizes, sizes) - 1, line[short])
    for parts, low, least, most in DEALS:
        dealt = (size >= least) & (size <= (most or len(line)))
        if dealt.any():
            part = (feature >> np.uint64(low) & np.uint64(parts - 1)).astype(np.int64)
            votes, sizes, at, total = vote(dealt, part)
            light = total < BLOCK_LETTERS
            add(votes[:, ~light], sizes[~light], line[at[~light]])
            light &= sizes >= BLOCK_WORDS
            if light.any():
                add_light(_majority(votes[:, light], sizes[light]), line[at[light]], part[at[light]], part)
    return np.concatenate([np.zeros(0, np.int64), *lines]), np.concatenate([np.zeros(0, np.uint64), *blocks])


def _features(letters: np.ndarray, starts: np.ndarray, hashes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(line, feature)``: words; of lines under three words, bytes or, if long, runs of three bytes.

    A feature has ``_FEATURE_BITS`` bits, and its letters in the lowest; bytes count as whole words.
    """
    n_words = np.diff(ends)
    line = np.repeat(np.arange(len(n_words)), n_words)
    by_word = n_words[line] >= BLOCK_WORDS
    few = np.flatnonzero(n_words < BLOCK_WORDS)
    bounds = np.append(starts, len(letters))
    first, size = bounds[ends[few]], bounds[ends[few + 1]] - bounds[ends[few]]
    owner = np.repeat(few, size)
    at = np.repeat(first - (np.cumsum(size) - size), size) + np.arange(len(owner))
    value = letters[at].astype(np.uint64)
    long = np.repeat(size > LONG_WORD, size)
    for k in (1, 2):
        there = long & (at + k < np.repeat(first + size, size))
        value[there] |= letters[at[there] + k].astype(np.uint64) << np.uint64(8 * k)
    size = np.diff(bounds)
    size = np.minimum(np.where(letters[starts] >= 0xE0, np.maximum(size, CHARACTER_LETTERS), size), int(_LETTERS)).astype(np.uint64)
    short = lambda full: full >> np.uint64(64 - _FEATURE_BITS) & ~_LETTERS
    return (np.concatenate((line[by_word], owner)),
            np.concatenate((short(hashes[by_word]) | size[by_word], short(mix(value + np.uint64(1))) | _LETTERS)))


def _of_slice(data: np.ndarray, texts: np.ndarray, rows: np.ndarray) -> Iterator[pa.RecordBatch]:
    letters, starts, at = _words(data, texts)
    if not len(at):
        return
    hashes = hash_runs(letters, starts)
    breaks = np.flatnonzero(data == 10)
    # a line starts with a text or after a line end
    lines = np.unique(np.concatenate((texts[:-1], breaks + 1)))
    ends = np.append(np.searchsorted(at, lines), len(at))
    full = np.flatnonzero(np.diff(ends))
    lines, ends = lines[full], np.append(ends[full], len(at))
    text = np.searchsorted(texts, lines, "right") - 1
    number = np.searchsorted(breaks, lines) - np.searchsorted(breaks, texts[text])
    n_words = np.diff(ends)
    depth = np.arange(len(at)) - np.repeat(ends[:-1], n_words)
    whole = mix(np.add.reduceat(hashes * powers(int(n_words.max()))[depth], ends[:-1]) + n_words.astype(np.uint64))
    line, feature = _features(letters, starts, hashes, ends)
    for low in range(0, len(full), _LINES_AT_ONCE):
        high = min(low + _LINES_AT_ONCE, len(full))
        here = (line >= low) & (line < high)
        keys = np.sort((line[here] - low).astype(np.uint64) << np.uint64(_FEATURE_BITS) | feature[here])
        keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]
        owner, blocks = _fingerprints((keys >> np.uint64(_FEATURE_BITS)).astype(np.int64),
                                      keys & np.uint64((1 << _FEATURE_BITS) - 1), high - low)
        ordered = blocks[np.argsort(owner, kind="stable")].view(np.int64)
        offsets = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=high - low))))
        yield pa.RecordBatch.from_arrays([
            pa.array(rows[text[low:high]]), pa.array(number[low:high].astype(np.int32)), pa.array(whole[low:high].view(np.int64)),
            pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ordered))], schema=_FIELDS)


def line_prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place, hash and fingerprint blocks of each line with a word; takes ``row`` and lower-case ``text``."""
    for batch in batches:
        rows = batch.column(0).to_numpy()
        data, texts = utf8(batch.column(1))
        for first, last in slices(texts, SLICE_BYTES):
            yield from _of_slice(data[texts[first]:texts[last]], texts[first:last + 1] - texts[first], rows[first:last])
