"""Whole texts to token ids, with each distinct word of a batch encoded once.

Neither supported kind of byte-pair tokenizer joins characters across a lone
space. So Arrow cuts a batch of texts at spaces and numbers the distinct
pieces, only pieces that the worker has not met yet are encoded, and numpy
lays the ids of all pieces out in text order. The ids equal those of encoding
each text whole; texts with other white space beside a space are encoded whole.
"""

from __future__ import annotations

import itertools
import os
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: Bytes of pieces and their ids that a worker remembers, and what each costs besides its letters.
REMEMBERED, PIECE_COST = 192 << 20, 180
#: Characters from which a piece is too rare to remember.
LONG_PIECE = 100
#: Bytes of text laid out at once, so that memory does not follow the batch size.
BYTES_AT_ONCE = 8 << 20
#: Characters handed to a tokenizer in one string and in one call.
SLICE, CALL = 1 << 16, 1 << 20

#: A word and the marks after it, which never share a token with letters or digits.
_WORD_AND_TAIL = r"(?s)^(?P<word>.*[A-Za-z0-9à-öø-ÿ])(?P<tail>[.,;:!?%&*$#)]+)$"
_SPACES_BESIDE_SPACE = r"^ | $|[\s\p{Z}\x0b\x1c-\x1f\x{85}] | [\s\p{Z}\x0b\x1c-\x1f\x{85}]|\x01"
#: Where every supported tokenizer begins a new word, whatever stands on either side. The
#: letters are those that stay letters when a tokenizer normalises them.
_WORD_EDGE = regex.compile(r"(?<=[A-Za-z\p{Han}\p{Hiragana}\p{Katakana}])(?=[0-9,;!?)、。，！？])")


def slices(text: str) -> Iterator[str]:
    """``text`` cut at edges of words into parts of about SLICE characters. The ids of the
    parts together are those of the text. A word that is longer stays whole."""
    begin = 0
    while len(text) - begin > SLICE and (edge := _WORD_EDGE.search(text, begin + SLICE)):
        yield text[begin : edge.start()]
        begin = edge.start()
    yield text[begin:]


def in_bounded_calls(encode_many: Callable[[list[str]], list[bytes]], strings: list[str]) -> list[bytes]:
    """The ids of each string, with at most about CALL characters in each call."""
    if max(map(len, strings), default=0) <= LONG_PIECE:
        step = CALL // LONG_PIECE + 1
        return [ids for i in range(0, len(strings), step) for ids in encode_many(strings[i : i + step])]
    out, part, of, size = [b""] * len(strings), [], [], 0

    def call():
        for i, ids in zip(of, encode_many(part)):
            out[i] = out[i] + ids if out[i] else ids

    for i, text in enumerate(strings):
        for piece in slices(text) if len(text) > SLICE else (text,):
            part.append(piece)
            of.append(i)
            size += len(piece) + 8
            if size >= CALL:
                call()
                part, of, size = [], [], 0
    call()
    return out


def tokenizer_file(name: str) -> str:
    """``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Batches of texts to their ids.

    ``encode_many`` turns a list of strings into the bytes of their ids and must
    accept whole texts. ``keeps_spaces`` says whether a token may begin with a
    space. Words and the marks after them are encoded apart and put together.
    """

    def __init__(
        self,
        encode_many: Callable[[list[str]], list[bytes]],
        keeps_spaces: bool,
        remembered: int = REMEMBERED,
    ):
        self.encode_many = lambda strings: in_bounded_calls(encode_many, strings)
        self.keeps_spaces, self.remembered = keeps_spaces, remembered
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        self.size = 0

    def _remember(self, pieces: list[str], ids: list[bytes]) -> None:
        """Adds to the known pieces. Those not met since the last but one clearing are forgotten."""
        known, size = self.known, PIECE_COST * len(pieces)
        for piece, found in zip(pieces, ids):
            if len(piece) < LONG_PIECE:
                known[piece] = found
                size += len(piece) + len(found)
        self.size += size

    def _ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each has; words not met before are encoded together."""
        if self.size > self.remembered // 2:
            self.known, self.earlier, self.size = {}, self.known, 0
        found = list(map(self.known.get, words))
        missing = [i for i, ids in enumerate(found) if ids is None]
        again = [i for i in missing if words[i] in self.earlier]
        for i in again:
            found[i] = self.earlier[words[i]]
        new = [i for i in missing if found[i] is None] if again else missing
        for i, ids in zip(new, self.encode_many([words[i] for i in new])):
            found[i] = ids
        self._remember([words[i] for i in missing], [found[i] for i in missing])
        return np.frombuffer(b"".join(found), "<u4"), np.fromiter(map(len, found), np.int64, len(found)) // 4

    def _lay_out(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self.keeps_spaces:
            pieces = pc.split_pattern(pc.replace_substring(texts, " ", "\x01 "), "\x01")
        else:
            pieces = pc.split_pattern(texts, " ")
        numbered = pieces.flatten().dictionary_encode()
        parts = pc.extract_regex(numbered.dictionary, _WORD_AND_TAIL)
        words = pc.coalesce(pc.struct_field(parts, "word"), numbered.dictionary).dictionary_encode()
        tails = pc.fill_null(pc.struct_field(parts, "tail"), "").dictionary_encode()
        ids, sizes = self._ids(words.dictionary.to_pylist() + tails.dictionary.to_pylist())
        both = np.column_stack([words.indices.to_numpy(), tails.indices.to_numpy() + len(words.dictionary)])
        ids, ends = _spread(ids, sizes, both.ravel())
        flat, ends = _spread(ids, np.diff(ends[1::2], prepend=0), numbered.indices.to_numpy(zero_copy_only=False))
        edges = np.concatenate([[0], ends])[pieces.offsets.to_numpy() - pieces.offsets[0].as_py()]
        return flat, edges

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, in order; a null text has none."""
        texts = pc.fill_null(texts, "")
        for part in _parts(texts):
            whole: dict[int, np.ndarray] = {}
            if self.keeps_spaces:
                odd = pc.match_substring_regex(part, _SPACES_BESIDE_SPACE)
                at = np.flatnonzero(odd.to_numpy(zero_copy_only=False))
                if len(at):
                    ids = self.encode_many(part.take(pa.array(at)).to_pylist())
                    whole = {int(i): np.frombuffer(x, "<u4") for i, x in zip(at, ids)}
                    part = pc.if_else(odd, "", part)
            flat, edges = self._lay_out(part)
            for i in range(len(part)):
                yield whole[i] if i in whole else flat[edges[i] : edges[i + 1]]


def _spread(ids: np.ndarray, sizes: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``ids`` that ``order`` names, one after another, and where each ends."""
    begins, lengths = np.cumsum(sizes) - sizes, sizes[order]
    ends = np.cumsum(lengths)
    return ids[np.repeat(begins[order] - (ends - lengths), lengths) + np.arange(lengths.sum())], ends


def _parts(texts: pa.Array) -> Iterator[pa.Array]:
    """Runs of ``texts`` of about BYTES_AT_ONCE each; a longer text comes alone."""
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // BYTES_AT_ONCE
    for _, run in itertools.groupby(range(len(texts)), part.__getitem__):
        run = list(run)
        yield texts.slice(run[0], len(run))


_ENCODERS: dict[str, TextEncoder] = {}


def library_encoder(path: str, keeps_spaces: bool) -> TextEncoder:
    """The encoder of a ``tokenizers`` file; a worker keeps it between tasks.

    ``keeps_spaces``: true for byte-level files, false for those that drop
    white space.
    """
    if path not in _ENCODERS:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        # A word of ASCII letters needs neither normalising nor splitting, which take half of the time.
        words_only = Tokenizer(tokenizer.model)

        def encode_many(strings: list[str]) -> list[bytes]:
            words, of, others = [], [], []
            for i, text in enumerate(strings):
                letters = text[1:] if keeps_spaces and text[:1] == " " else text
                if letters.isascii() and letters.isalpha():
                    of.append(i)
                    # Byte-level vocabularies write a space as U+0120.
                    words.append(text.replace(" ", "\u0120") if keeps_spaces else text.lower())
                else:
                    others.append(i)
            out = [b""] * len(strings)
            for chosen, places, given in ((words_only, of, words), (tokenizer, others, [strings[i] for i in others])):
                for i, found in zip(places, chosen.encode_batch_fast(given, add_special_tokens=False)):
                    out[i] = array("I", found.ids).tobytes()
            return out

        _ENCODERS[path] = TextEncoder(encode_many, keeps_spaces)
    return _ENCODERS[path]
