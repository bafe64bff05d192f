"""Encoding Arrow text columns with a public subword vocabulary.

Natural text repeats its words, so each distinct word is encoded once per
Python worker and texts are assembled from the stored ids. That is exact for
vocabularies that ignore letter case and whose tokens never cross white
space or the border between a letter and the ASCII punctuation after it; the
constructor refuses others. Texts are encoded whole if they spell out a special
token or hold one of the few letters that become a letter and a mark when they
are normalised, since the mark joins the punctuation.
"""

from __future__ import annotations

import functools
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cartwheel.llm.words import array_slices, split_words

#: A character that white space surrounds in joined words; it becomes a token of its own.
_MARK = "\x01"
_LETTER_THEN_PUNCTUATION = r"(\pL)([!-/:-@\[-`{-~])"
_PROBE = "The cat's HATS, don't (cost) 45.50$ more;\n\tnaïve straße!!! ΣΣ a_b | e-mail: x@y.example we'll##"
#: Words remembered by a worker, about 50 bytes each.
_KNOWN_WORDS = 600_000
_JOINED = 2000


@functools.cache
def _letters_with_marks() -> str:
    """Letters whose normal form in lower case ends in something else than a letter, such as the Turkish dotted capital I."""
    letters = (chr(code) for code in range(0x80, 0x30000) if chr(code).isalpha())
    return "".join(letter for letter in letters if not unicodedata.normalize("NFC", letter.lower())[-1].isalpha())


class WordTokenizer:
    """Encodes texts as the `tokenizers` library does, without adding special tokens."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._special = [token.content.lower() for token in self._tokenizer.get_added_tokens_decoder().values()]
        mark = self._whole(_MARK)
        if len(mark) != 1:
            raise ValueError(f"{path}: the separator character is not a single token")
        self._mark = mark[0]
        self._forget()
        _, ids = self.encode(pa.array([_PROBE]))
        if ids.tolist() != self._whole(_PROBE):
            raise ValueError(f"{path}: its tokens depend on letter case or cross white space")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Offsets (one more than texts) and ids: text i holds ids[offsets[i]:offsets[i + 1]]. Null is empty."""
        parts = [self._encode_slice(part) for part in array_slices(texts)]
        counts = [np.diff(offsets) for offsets, _ in parts]
        return np.cumsum(np.concatenate([[0], *counts])), np.concatenate([np.empty(0, np.uint32), *(ids for _, ids in parts)])

    def _encode_slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = pc.fill_null(texts, "")
        folded = pc.ascii_lower(texts)
        special = np.zeros(len(texts), bool)
        for token in self._special:
            special |= pc.match_substring(folded, token).to_numpy(zero_copy_only=False)
        special |= pc.match_substring_regex(texts, f"[{_letters_with_marks()}]").to_numpy(zero_copy_only=False)
        if special.any():
            folded = pc.if_else(pa.array(special), "", folded)
        words = split_words(pc.replace_substring_regex(folded, _LETTER_THEN_PUNCTUATION, r"\1 \2"), lower=False)
        starts, lengths = self._look_up(words.vocabulary)
        lengths = lengths[words.codes]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        source = np.repeat(starts[words.codes] - ends[:-1], lengths) + np.arange(ends[-1])
        offsets, ids = ends[words.offsets], self._ids[source]
        return self._insert_whole(texts, np.flatnonzero(special), offsets, ids) if special.any() else (offsets, ids)

    def _whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _insert_whole(self, texts, rows, offsets, ids):
        parts, counts, last = [], np.diff(offsets), 0
        for row in rows.tolist():
            whole = np.array(self._whole(texts[row].as_py()), np.uint32)
            parts += [ids[last : offsets[row]], whole]
            counts[row], last = len(whole), offsets[row]
        return np.concatenate([[0], np.cumsum(counts)]), np.concatenate([*parts, ids[last:]])

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._bounds, self._ids = np.zeros(1, np.int64), np.empty(0, np.uint32)

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of every word start among the known ids, and how many they are."""
        if len(self._words) > _KNOWN_WORDS:
            self._forget()
        found = pc.index_in(words, value_set=self._words)
        unknown = found.is_null().to_numpy(zero_copy_only=False)
        places = found.fill_null(0).to_numpy().astype(np.int64)
        if unknown.any():
            places[unknown] = len(self._words) + np.arange(unknown.sum())
            self._learn(words.filter(pa.array(unknown)))
        return self._bounds[places], self._bounds[places + 1] - self._bounds[places]

    def _learn(self, words: pa.Array) -> None:
        encoded = [self._encode_words(words.slice(start, _JOINED).to_pylist()) for start in range(0, len(words), _JOINED)]
        counts = np.concatenate([counts for counts, _ in encoded])
        self._words = pa.concat_arrays([self._words, words])
        self._bounds = np.concatenate([self._bounds, self._bounds[-1] + np.cumsum(counts)])
        self._ids = np.concatenate([self._ids, *(ids for _, ids in encoded)])

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of every word, and the ids of all."""
        ids = np.array(self._whole(f" {_MARK} ".join(words)), np.uint32)
        marks = ids == self._mark
        if marks.sum() == len(words) - 1:
            return np.diff(np.flatnonzero(marks), prepend=-1, append=len(ids)) - 1, ids[~marks]
        each = [self._whole(word) for word in words]  # a word holds the separator itself
        return np.array([len(x) for x in each]), np.array([x for own in each for x in own], np.uint32)


@functools.lru_cache(maxsize=1)
def load_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python worker; its known words outlive a task."""
    return WordTokenizer(path)
