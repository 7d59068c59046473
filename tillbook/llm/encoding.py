"""Exact tokenizer ids for whole texts, from a cache of the pieces between spaces.

Both kinds of tokenizer supported here never join characters across a space
that another character follows, so a text's ids are the ids of its pieces in a
row. Most pieces repeat, so few of them reach the tokenizer itself: each is looked
up once for several texts, without the marks after it, and new words are encoded
together. Texts that name an added token are given to the tokenizer whole,
because those strings are looked for before a text is split.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import compress, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillbook.llm.batches import step_cache

#: Words that a Python worker remembers, and words with marks after them, which take less work to put together.
#: The first ones to come are mostly the frequent ones, so they stay.
CACHED_PIECES, CACHED_MARKED = 400_000, 120_000
_CUT, _LONGER = re.compile(r" (?=\S)"), re.compile(r" (?:\s|\Z)")
#: Latin letters that stay single letters in lower case, and marks that always part from a letter before them.
_LETTER = "[A-Za-zÀ-ÖØ-öø-įı-ʯ]"
_LETTERS, _LINE_LETTERS = re.compile(f"{_LETTER}+").fullmatch, re.compile(f"\n?{_LETTER}+").fullmatch
_MARKS = ".,;:!?*$%&#|()-"
_MARKED = rf"\A(?P<word>\n?{_LETTER}+)(?P<marks>[{re.escape(_MARKS)}]+)\z"
#: New lines between other characters, where a text can be cut as at spaces.
_LINE = re.compile(r"\n(?<=\S\n)(?=\S)")
#: New words that are encoded as one text.
_TOGETHER = 1000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenizer_json(path: str) -> str:
    """The file's content, to be sent to the executors, which need not see the path."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@step_cache(2)
def encoder(definition: str, remembered: int = CACHED_PIECES) -> PieceEncoder:
    """This worker's encoder for a tokenizer, kept from task to task; it remembers so many words."""
    return PieceEncoder(definition, remembered)


def pieces(text: str) -> list[str]:
    """The text cut at each space that another character follows; those spaces are left out."""
    return _CUT.split(text) if _LONGER.search(text) else text.split(" ")


class _Letters(dict):
    """How a tokenizer's model spells each letter."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def __missing__(self, letter: int) -> str:
        self[letter] = spelled = _spelled(self._tokenizer, chr(letter))
        return spelled


def _spelled(tokenizer: Tokenizer, text: str) -> str:
    text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
    return "".join(part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text))


class PieceEncoder(dict):
    """The ids of pieces with the space before them, as bytes of little-endian 32-bit integers.

    Pieces that begin with a new line have no space before them.
    """

    def __init__(self, definition: str, remembered: int = CACHED_PIECES):
        self._remembered = remembered
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.lengths = PieceLengths(self)
        self._model = self.tokenizer.model
        self._letters = _Letters(self.tokenizer)
        self._space = _spelled(self.tokenizer, " a")[:-1]
        self._marks: dict[str, bytes] = {"": b""}
        self._first, self._last = self._edges()

    def _edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Which ids begin a word, with the space or new line before it, and which end one, where the tokenizer marks that."""
        tokens = self.tokenizer.get_vocab()
        first, last = np.zeros((2, max(tokens.values()) + 1), bool)
        before = tuple(filter(None, (self._space, _spelled(self.tokenizer, "\na")[:-1])))
        after = getattr(self._model, "end_of_word_suffix", None)
        for token, i in tokens.items():
            first[i] = bool(before) and token.startswith(before)
            last[i] = bool(after) and token.endswith(after)
        return first, last

    def __missing__(self, piece: str) -> bytes:
        word = piece.rstrip(_MARKS)
        if not _LETTERS(word):
            ids = self.encode([" " + piece])[0]
        elif word == piece:  # a run of letters is one word to the model: the steps before it can be left out
            ids = np.array([t.id for t in self._model.tokenize(self._space + word.translate(self._letters))], "<u4").tobytes()
        else:
            ids = self[word] + self._marked(piece[len(word) :])
            if len(self) >= CACHED_MARKED:
                return ids
        if len(self) < self._remembered:
            self[piece] = ids
        return ids

    def _marked(self, marks: str) -> bytes:
        if marks not in self._marks:
            self._marks[marks] = self.encode([marks])[0]
        return self._marks[marks]

    def _together(self, words: Sequence[str]) -> Iterator[bytes]:
        """The ids of runs of letters, many to a text; these are cut where words begin."""
        groups = [[w if w[0] == "\n" else " " + w for w in words[a : a + _TOGETHER]] for a in range(0, len(words), _TOGETHER)]
        for group, found in zip(groups, self.encode(["".join(group) for group in groups]), strict=True):
            ids = np.frombuffer(found, "<u4")
            begins = self._first[ids]
            begins[1:] |= self._last[ids[:-1]]
            begins[:1] = True
            at = [*(np.flatnonzero(begins) * 4).tolist(), len(found)]
            yield from [found[a:b] for a, b in pairwise(at)] if len(at) == len(group) + 1 else self.encode(group)

    def of(self, pieces: Sequence[str]) -> list[bytes]:
        """The ids of different pieces."""
        known = list(map(self.get, pieces))
        new = [piece for piece, ids in zip(pieces, known, strict=True) if ids is None]
        letters = [bool(_LINE_LETTERS(piece)) for piece in new]
        words, others = list(compress(new, letters)), [p for p, is_word in zip(new, letters, strict=True) if not is_word]
        found = dict(zip(words, self._together(words), strict=True))
        found.update(zip(others, self.encode([p if p[:1] == "\n" else " " + p for p in others]), strict=True))
        self.update(islice(found.items(), max(0, self._remembered - len(self))))
        return [found[piece] if ids is None else ids for piece, ids in zip(pieces, known, strict=True)]

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Ids of texts as the tokenizer gives them, without begin, end or other special tokens."""
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _cut(self, texts: Sequence[str | None]) -> Iterator[tuple[bytes, list[str]]]:
        """For each text the ids of what comes first, without a space before it, and the pieces after it."""
        cut = [[t or ""] if not t or any(a in t for a in self.added) else pieces(t) for t in texts]
        return zip(self.encode([c[0] for c in cut]), (c[1:] for c in cut), strict=True)

    def ids(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """Ids of whole texts; null counts as empty."""
        plain = [bool(t) and not _LONGER.search(t) and not any(a in t for a in self.added) for t in texts]
        found = self._plain_ids(list(compress(texts, plain)))
        cut = self._cut([t for t, is_plain in zip(texts, plain, strict=True) if not is_plain])
        others = (np.frombuffer(b"".join([first, *map(self.__getitem__, rest)]), "<u4") for first, rest in cut)
        return [next(found if is_plain else others) for is_plain in plain]

    def _plain_ids(self, texts: Sequence[str]) -> Iterator[np.ndarray]:
        """Ids of texts that can be cut at every space."""
        if not texts:
            return
        texts = [_LINE.sub(" \n", t) for t in texts]
        cut = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        bounds = np.asarray(cut.offsets)
        pieces = cut.values.dictionary_encode()
        which = np.array(pieces.indices)
        which[bounds[:-1]] = np.arange(len(texts)) + len(pieces.dictionary)  # what comes first has no space before it
        first = pa.array(self.encode([t.partition(" ")[0] for t in texts]), pa.large_binary())
        ids = pa.concat_arrays([self._piece_ids(pieces.dictionary), first]).take(pa.array(which))
        _, offsets, data = ids.buffers()
        at = np.frombuffer(offsets, np.int64)[bounds] // 4
        joined = np.frombuffer(data, "<u4", at[-1])
        for a, b in pairwise(at.tolist()):
            yield joined[a:b]

    def _piece_ids(self, pieces: pa.Array) -> pa.Array:
        """The ids of different pieces, each put together from those of a word and of the marks after it."""
        parted = pc.extract_regex(pieces, _MARKED)
        words = pc.coalesce(pc.struct_field(parted, "word"), pieces).dictionary_encode()
        marks = pc.fill_null(pc.struct_field(parted, "marks"), "").dictionary_encode()
        ids = pa.array(self.of(words.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary())
        after = pa.array(map(self._marked, marks.dictionary.to_pylist()), pa.large_binary())
        return pc.binary_join_element_wise(ids.take(words.indices), after.take(marks.indices), pa.scalar(b"", pa.large_binary()))

    def counts(self, texts: Sequence[str | None], frequent: Mapping[str, int]) -> list[int]:
        """Numbers of ids of whole texts. ``frequent`` has those of common pieces; the worker remembers others."""
        if not self.lengths:
            self.lengths.update(frequent)
        return [len(first) // 4 + sum(map(self.lengths.__getitem__, rest)) for first, rest in self._cut(texts)]


class PieceLengths(dict):
    """How many ids each piece has."""

    def __init__(self, encoder: PieceEncoder):
        self._encoder = encoder

    def __missing__(self, piece: str) -> int:
        length = len(self._encoder[piece]) // 4
        if len(self) < CACHED_MARKED:
            self[piece] = length
        return length


def in_groups(texts: Sequence[str | None], characters: int = 1 << 20) -> Iterable[tuple[int, int]]:
    """Ranges of consecutive texts with about so many characters."""
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= characters:
            yield first, i + 1
            first, size = i + 1, 0
    if first < len(texts):
        yield first, len(texts)
