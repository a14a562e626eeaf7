"""Encode text to token ids with a ``tokenizers`` file, caching the ids of each distinct word."""

import os
from functools import cached_property
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from seatpost.llm.arrays import Texts, to_binary_array

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_WORDS_PER_CALL = 512

# A Unicode noncharacter, registered as an added token to separate words encoded in a single call.
_SEPARATOR = "\U0010ffff"

# Lookup table of the bytes that can end a UTF-8 whitespace character.
_ENDS_SPACE = np.zeros(256, bool)
_ENDS_SPACE[
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()]
] = True
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])

# Sample text covering every kind of word boundary that texts are split on.
_PROBE_TEXT = (
    "One two,  three.\nFour\n\n five's 12 345.6 é è...\t x.y (z) \u00a0 w,'s ! \n"
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("pass the folder of the tokenizer files or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def _word_offsets(texts: Texts) -> np.ndarray:
    """Return the byte offsets of word boundaries.

    Splits before each run of spaces and newlines, and between a letter and a period or comma.
    """
    data = np.frombuffer(texts.data, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    lead_bytes = data[spaces - 2]
    is_boundary[spaces] = ~_ENDS_SPACE[data[spaces - 1]] | (
        (lead_bytes >= 0xC3) & (lead_bytes <= 0xDF)
    )
    punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    is_boundary[punctuation] = _IS_LETTER[data[punctuation - 1]]
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _is_space_prefixed_word(word: str) -> bool:
    """Return whether a word consists of one or more spaces or newlines followed by only letters."""
    return word[0] in " \n" and word.lstrip(" \n").lower().isalpha()


class Encoder:
    """Produces the same ids as tokenizing each text whole, with ``end_id`` appended to each.

    A tokenizer that splits on word boundaries before merging encodes a word the same way in any
    context, so words and their ids are cached, up to ``memo_bytes``. Other tokenizers are given
    whole texts. Broadcast the encoder so that each Python worker reuses its cache across a job's
    tasks and executors do not need the file. Special token strings in a text are encoded as
    ordinary text.
    """

    def __init__(self, path: str, end_id: int, memo_bytes: int = 48 << 20):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end_id = end_id
        self._memo_bytes = memo_bytes
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def _load(self, *added_tokens: str) -> Tokenizer:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.add_tokens(
            [AddedToken(token, normalized=False) for token in added_tokens]
        )
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return self._load(_SEPARATOR)

    @cached_property
    def _unfenced(self) -> Tokenizer:
        return self._load()

    @cached_property
    def _splits_at_words(self) -> bool:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if pre_tokenizer is None:
            return False

        def pre_tokenize(text: str) -> list[str]:
            normalized = (
                normalizer.normalize_str(text) if normalizer is not None else text
            )
            return [part for part, _ in pre_tokenizer.pre_tokenize_str(normalized)]

        probe = Texts.of([_PROBE_TEXT.encode()])
        words = to_binary_array(probe.data, _word_offsets(probe)).to_pylist()
        return pre_tokenize(_PROBE_TEXT) == [
            part for word in words for part in pre_tokenize(word.decode())
        ]

    @cached_property
    def _ends_word(self) -> np.ndarray | None:
        """Mask of end-of-word token ids, or None if some word endings might not be marked."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        is_byte_level = "ByteLevel(" in repr(self._tokenizer.pre_tokenizer)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        unmarked = {token.content for token in added_tokens if not token.special} - {
            _SEPARATOR
        }
        if not (suffix and is_byte_level and self._splits_at_words) or unmarked:
            return None
        vocabulary = self._tokenizer.get_vocab()
        if any(byte + suffix not in vocabulary for byte in ByteLevel.alphabet()):
            return None
        mask = np.zeros(max(vocabulary.values()) + 1, bool)
        mask[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        return mask

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the start offset of each text."""
        boundaries = (
            _word_offsets(texts) if self._splits_at_words else np.unique(texts.offsets)
        )
        words = pc.dictionary_encode(to_binary_array(texts.data, boundaries))
        ids_per_word = self._recall(words.dictionary).take(words.indices)
        offsets = ids_per_word.offsets.to_numpy()[
            np.searchsorted(boundaries, texts.offsets)
        ]
        ids = np.insert(ids_per_word.values.to_numpy(), offsets[1:], self._end_id)
        return ids, offsets + np.arange(len(offsets))

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words, tokenizing any cache misses.

        A full cache evicts its newer half, since the older half holds the common words.
        """
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        uncached = words.take(misses)
        batch_starts = range(0, len(uncached), _WORDS_PER_CALL)
        encoded = [
            self._tokenize(uncached.slice(start, _WORDS_PER_CALL))
            for start in batch_starts
        ]
        self._words = pa.concat_arrays([self._words, uncached])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        ids = self._ids.take(cache_indices)
        while (
            len(self._words)
            and self._words.nbytes + self._ids.nbytes > self._memo_bytes
        ):
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        return ids

    def _tokenize(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word.

        A separator costs as much to encode as a word, so space-prefixed alphabetic words are
        concatenated without one when the tokenizer marks word endings.
        """
        strings = [word.decode(errors="replace") for word in words.to_pylist()]
        if self._ends_word is None:
            return self._tokenize_apart(strings)
        is_plain = np.fromiter(map(_is_space_prefixed_word, strings), bool)
        concatenated = "".join(compress(strings, is_plain))
        (encoding,) = self._tokenizer.encode_batch_fast(
            [concatenated], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        # An extra end-of-word token means the tokenizer split one word into several.
        if len(word_ends) != is_plain.sum():
            return self._tokenize_apart(strings)
        plain_ids = pa.ListArray.from_arrays(
            np.append(0, word_ends).astype(np.int32), ids
        )
        other_ids = self._tokenize_apart(list(compress(strings, ~is_plain)))
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(word_ends) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([plain_ids, other_ids]).take(indices)

    def _tokenize_apart(self, strings: list[str]) -> pa.Array:
        if any(_SEPARATOR in string for string in strings):
            encodings = self._unfenced.encode_batch_fast(
                strings, add_special_tokens=False
            )
            return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
        delimited = _SEPARATOR.join(["", *strings, ""])
        (encoding,) = self._tokenizer.encode_batch_fast(
            [delimited], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        separator_indices = np.flatnonzero(
            ids == self._tokenizer.token_to_id(_SEPARATOR)
        )
        offsets = (separator_indices - np.arange(len(separator_indices))).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, np.delete(ids, separator_indices))
