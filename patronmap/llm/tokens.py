"""Document tokenization using a tokenizer file from the `tokenizers` library."""

import os
from array import array
from collections.abc import Callable
from itertools import batched, chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from patronmap.llm.batches import lengths_to_offsets, concat_ranges, slice_batches

# Each worker's word cache uses about 45 bytes per word, plus a 16 MB hash table.
REMEMBERED_WORDS = 1_200_000
WORD_SLOTS = 2**22
STRINGS_PER_CALL = 1024

# The tokenizer's per-string overhead equals the cost of one word, so uncached words are joined with a rare delimiter.
WORDS_PER_STRING = 128
WORD_DELIMITER = "\x01"

# Words, punctuation and a combining accent around every kind of ASCII whitespace.
SPACING_PROBE = (
    " It's  12.5 km,\tÉté \N{COMBINING ACUTE ACCENT}x\n\n's\r\n(a)\v-\f- end. "
)

# Many rare words are just a cached word followed by a full stop or comma.
PUNCTUATION_PROBE = "One, two. e.g., it's. U.S.A. a.b,c d.'s etc... no.5 www.example.com x.\N{COMBINING ACUTE ACCENT} y.) z,!"
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))


def resolve_tokenizer_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Give the folder that holds {file_name}, or set TOKENIZER_DIR"
        )
    return os.path.join(directory, file_name)


class DocumentEncoder:
    """Encodes texts as token ids, appending `end_id` to each and adding none of the tokenizer's special tokens.

    The tokenizer is loaded on the driver and serialised with the job. With `by_word`, intended for tokenizers that
    discard whitespace, each distinct word is encoded once per worker and cached, giving the same ids several times
    faster. If the tokenizer also splits letters from a following full stop or comma, words are cached without it.
    """

    def __init__(self, path: str, end_id: int, by_word: bool = False):
        self.tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.end_id, self.by_word = end_id, by_word
        self._memory: _WordCache | None = None
        if (
            by_word
            and self._encode([SPACING_PROBE])[0]
            != self._encode(SPACING_PROBE.split())[0]
        ):
            raise ValueError(
                f"The ids of {path} depend on white space, so it cannot encode word by word"
            )
        self._parts_stops = by_word and self._ignores_space_before_stops()

    def sentence_enders(self) -> np.ndarray:
        """Return a boolean mask, indexed by token id, of the tokens ending in `.`, `?` or `!`."""
        vocabulary = self.tokenizer.get_vocab()
        word_suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None) or ""
        endings = tuple(punctuation + word_suffix for punctuation in ".?!")
        mask = np.zeros(max(self.end_id, *vocabulary.values()) + 1, bool)
        mask[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(endings)
            ]
        ] = True
        return mask

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts, and the offsets of the text boundaries."""
        encode_batch = (
            self._encode_words
            if self.by_word
            else lambda batch_texts: self._encode(batch_texts.to_pylist())
        )
        encoded_batches = [
            encode_batch(batch["text"])
            for batch in slice_batches([pa.record_batch({"text": texts})])
        ]
        ids, lengths = map(np.concatenate, zip(*encoded_batches))
        ends = np.cumsum(lengths)
        return np.insert(ids, ends, self.end_id), np.append(
            0, ends + np.arange(1, len(ends) + 1)
        )

    def _encode(self, strings: list[str]) -> tuple[array, list[int]]:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        ids, lengths = array("i"), []
        for start in range(0, len(strings), STRINGS_PER_CALL):
            batch = strings[start : start + STRINGS_PER_CALL]
            id_lists = [
                encoding.ids
                for encoding in self.tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            ids.extend(chain.from_iterable(id_lists))
            lengths.extend(map(len, id_lists))
        return ids, lengths

    def _ignores_space_before_stops(self) -> bool:
        probes = [
            PUNCTUATION_PROBE,
            *(
                token.content
                for token in self.tokenizer.get_added_tokens_decoder().values()
            ),
        ]
        probes += [
            token
            for token in self.tokenizer.get_vocab()
            if "." in token or "," in token
        ]
        return self._encode(probes) == self._encode(
            _insert_space_before_punctuation(pa.array(probes)).to_pylist()
        )

    def _encode_joined(self, words: list[str]) -> tuple[array, list[int]]:
        """Like `_encode`, but join words into fewer strings. Encode them separately if the delimiter is ambiguous."""
        delimiter_ids = self._encode([WORD_DELIMITER])[0]
        ids = array("i")
        lengths = []
        if len(delimiter_ids) != 1:
            return self._encode(words)
        for batch in batched(words, WORDS_PER_STRING):
            joined_ids = np.asarray(
                self._encode([f" {WORD_DELIMITER} ".join(("", *batch, ""))])[0]
            )
            is_delimiter = joined_ids == delimiter_ids[0]
            boundaries = is_delimiter.nonzero()[0]
            if len(boundaries) == len(batch) + 1:
                batch_ids = joined_ids[~is_delimiter]
                batch_lengths = (boundaries[1:] - boundaries[:-1] - 1).tolist()
            else:
                batch_ids, batch_lengths = self._encode(list(batch))
            ids.frombytes(batch_ids.tobytes())
            lengths += batch_lengths
        return ids, lengths

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._memory is None or len(self._memory) > REMEMBERED_WORDS:
            self._memory = _WordCache()
        word_lists = pc.ascii_split_whitespace(
            _insert_space_before_punctuation(texts) if self._parts_stops else texts
        )
        words = pc.dictionary_encode(word_lists.flatten())
        distinct_ids, lengths = self._memory.ids_of(
            words.dictionary, self._encode_joined
        )
        word_indices = np.asarray(words.indices)
        token_counts = lengths[word_indices]
        ids = distinct_ids[
            concat_ranges(lengths_to_offsets(lengths)[word_indices], token_counts)
        ]
        return ids, np.diff(
            lengths_to_offsets(token_counts)[
                lengths_to_offsets(word_lists.value_lengths())
            ]
        )


def _insert_space_before_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space before each full stop or comma that follows an ASCII letter."""
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    validity, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    data = np.frombuffer(data, np.uint8, offsets[-1])
    positions = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    positions = positions[_IS_LETTER[data[positions - 1]]]
    new_buffers = offsets + np.searchsorted(positions, offsets), np.insert(
        data, positions, ord(" ")
    )
    return pa.Array.from_buffers(
        texts.type, len(texts), [validity, *map(pa.py_buffer, new_buffers)]
    )


class _WordCache:
    """Caches token ids by word in flat arrays, using a third of the memory of a dict. Entry 0 is the empty word.

    Each hash slot points to the most recent word that hashed to it. Lookups compare the stored string, so a
    collision only causes a word to be re-encoded.
    """

    def __init__(self):
        self.slots = np.zeros(WORD_SLOTS, np.int32)
        self.spellings = bytearray()
        self.spelling_offsets = array("q", [0, 0])
        self.ids = array("i")
        self.id_offsets = array("q", [0, 0])

    def __len__(self) -> int:
        return len(self.id_offsets) - 1

    def ids_of(
        self, words: pa.Array, encode: Callable[[list[str]], tuple[array, list[int]]]
    ) -> tuple[np.ndarray, ...]:
        """Return concatenated token ids and per-word token counts for distinct `words`, encoding any cache misses."""
        strings = words.to_numpy(zero_copy_only=False)
        slots = np.fromiter(map(hash, strings), np.int64, len(strings)) % WORD_SLOTS
        entry_indices = self.slots[slots]
        misses = np.flatnonzero(pc.not_equal(self._spelt(entry_indices), words))
        self.slots[slots[misses]] = entry_indices[misses] = len(self) + np.arange(
            len(misses)
        )
        ids, lengths = encode(strings[misses].tolist())
        byte_lengths = np.asarray(pc.binary_length(words))[misses]
        self.id_offsets.frombytes(
            (len(self.ids) + lengths_to_offsets(lengths)[1:]).tobytes()
        )
        self.spelling_offsets.frombytes(
            (len(self.spellings) + lengths_to_offsets(byte_lengths)[1:]).tobytes()
        )
        self.ids += ids
        self.spellings += "".join(strings[misses]).encode()
        starts, ends = np.asarray(self.id_offsets)[
            np.stack([entry_indices, entry_indices + 1])
        ]
        return np.asarray(self.ids)[concat_ranges(starts, ends - starts)], ends - starts

    def _spelt(self, entry_indices: np.ndarray) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.spelling_offsets),
            pa.py_buffer(self.spellings),
        ]
        return pa.Array.from_buffers(pa.large_string(), len(self), buffers).take(
            entry_indices
        )
