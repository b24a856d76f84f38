"""Encoding whole texts with a public tokenizer file, remembering words already seen."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

#: Splitting at white space takes these control characters for it, the tokenizer does not.
_OTHER_SPACES = "[\x1c-\x1f]"
_MOST_WORDS = 400_000
#: Letters below U+0250 are already composed; lower case must not add a mark to them.
_LETTERS = "".join(c for c in map(chr, range(0x250)) if c.isalpha() and c.lower().isalpha())
_SMALL = frozenset(_LETTERS.lower())
_LETTERS_AND_SIGNS = f"^(?P<letters>[{_LETTERS}]+)(?P<signs>[.,;:!?]*)$"
#: Stands between words with other signs that are encoded together; those that hold it are encoded alone.
_BORDER = "!"
#: Text encoded at a time: the more, the fewer words are looked up again; the less, the less memory it takes.
_BATCH_BYTES = 4 << 20
_encoders: dict[int, "TextEncoder"] = {}


def tokenizer_definition(path: str | None = None) -> str:
    """The tokenizer file's content, read where the job is submitted so that it can be sent to the tasks."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def encoder_for(definition: str) -> "TextEncoder":
    """One encoder per process and definition. Broadcast, it is made anew in each worker, serves all tasks of the job there and then goes."""
    key = hash(definition)
    if key not in _encoders:
        _encoders[key] = TextEncoder(definition)
    return _encoders[key]


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices to encode at a time, by the size of their texts and not by their number."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy().astype(np.int64))
    starts = [0, *(np.flatnonzero(np.diff(ends // _BATCH_BYTES)) + 1).tolist(), batch.num_rows]
    for start, end in zip(starts, starts[1:]):
        yield batch.slice(start, end - start)


class _ByteSigns(dict):
    """The signs that byte-level models write for each character's UTF-8 bytes."""

    def __missing__(self, code: int) -> str:
        whole = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self[code] = whole.pre_tokenize_str(chr(code))[0][0]
        return self[code]


class TextEncoder:
    """Encodes texts word by word, for tokenizers that never join tokens across white space.

    The ids equal those of ``Tokenizer.encode(text, add_special_tokens=False)``. Each distinct word of a batch is
    looked up once. Words made of letters and closing punctuation are split there, lower-cased, and passed to the
    merge model directly, many at a time.
    """

    def __init__(self, definition: str):
        # Every task encodes on a core of its own; further threads would only take time from other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.definition = definition
        self.tokenizer = Tokenizer.from_str(definition)
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        self.border = self.merges.encode(_BORDER, add_special_tokens=False).ids[-1]
        self.signs = _ByteSigns()
        # How many signs each token of the merge model stands for.
        vocabulary, end = self.merges.get_vocab(), self.tokenizer.model.end_of_word_suffix or ""
        self.lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self.lengths[list(vocabulary.values())] = [len(token.removesuffix(end)) for token in vocabulary]
        # Small letters, closing signs and all other words, in the order learned. The ids of the k-th one are
        # those from starts[k] to starts[k + 1].
        self.words: dict[str, int] = {"": 0}
        self.starts = np.zeros(1 << 16, np.int64)
        self.ids = np.zeros(1 << 18, np.uint32)

    def __reduce__(self):
        return TextEncoder, (self.definition,)

    def _keep(self, words: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        """Remember new words, given the ids of all and how many each has."""
        at = len(self.words)
        used = int(self.starts[at])
        while at + len(words) + 1 > len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
        while used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[used : used + len(ids)] = ids
        self.starts[at + 1 : at + len(words) + 1] = used + np.cumsum(sizes)
        self.words.update(zip(words, range(at, at + len(words))))

    def _learn(self, new: list[str]) -> None:
        small = [word for word in new if _SMALL.issuperset(word)]
        for k in range(0, len(small), 200):
            words = small[k : k + 200]
            signs = [word if word.isascii() else word.translate(self.signs) for word in words]
            ids = self._together(self.merges, " ".join(signs))
            # The merge model keeps every sign, so the tokens' lengths tell where words end.
            ends = np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum([len(word) for word in signs])) + 1
            self._keep(words, ids, np.diff(ends, prepend=0))
        others = [word for word in new if word not in self.words]
        together = [word for word in others if _BORDER not in word]
        for k in range(0, len(together), 200):
            ids = self._together(self.tokenizer, f" {_BORDER} ".join([*together[k : k + 200], ""]))
            border = ids == self.border
            self._keep(together[k : k + 200], ids[~border], np.diff(np.flatnonzero(border), prepend=-1) - 1)
        for word in others:
            if _BORDER in word:
                ids = self.tokenizer.encode(word, add_special_tokens=False).ids
                self._keep([word], np.array(ids, np.uint32), np.array([len(ids)]))

    @staticmethod
    def _together(tokenizer: Tokenizer, text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def encode(self, text: str | None) -> np.ndarray:
        """All token ids of the text; none for null."""
        return self.encode_all([text], 0)[0][:-1]

    def encode_all(self, texts: pa.Array | list[str | None], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, ``end_id`` after each, and where each text ends among them."""
        texts = pc.fill_null(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()), "")
        if pc.any(pc.match_substring_regex(texts, _OTHER_SPACES)).as_py():
            whole = pc.match_substring_regex(texts, _OTHER_SPACES).to_pylist()
            split = pa.array([[text] if w else text.split() for text, w in zip(texts.to_pylist(), whole)], pa.list_(pa.string()))
        else:
            split = pc.utf8_split_whitespace(texts)
        coded = split.flatten().dictionary_encode()
        ids, ends = self._ids(coded.dictionary)
        # The end id is one more word, put after the last one of each text.
        ids, offsets = np.append(ids, np.uint32(end_id)), np.concatenate([[0], ends, [len(ids) + 1]]) * 4
        encoded = pa.Array.from_buffers(pa.large_binary(), len(ends) + 1, [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
        last = np.cumsum(pc.list_value_length(split).to_numpy())
        found = encoded.take(pa.array(np.insert(coded.indices.to_numpy(), last, len(ends))))
        _, places, data = found.buffers()
        ends = np.frombuffer(places, np.int64)[last + np.arange(1, len(last) + 1)] // 4
        return np.frombuffer(data, np.uint32, ends[-1] if len(ends) else 0), ends

    def _ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and where each word ends among them."""
        if len(self.words) > _MOST_WORDS:
            # Common words are among those learned first.
            self.words = dict(islice(self.words.items(), _MOST_WORDS // 2))
        found = pc.extract_regex(words, _LETTERS_AND_SIGNS)
        letters, signs = pc.utf8_lower(pc.struct_field(found, 0)), pc.struct_field(found, 1)
        parts = pa.concat_arrays([pc.coalesce(letters, words), pc.fill_null(signs, "")]).dictionary_encode()
        names = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        rows = np.fromiter(map(self.words.get, names, repeat(-1)), np.int64, len(names))
        places = np.flatnonzero(rows < 0)
        if len(places):
            new = [names[k] for k in places.tolist()]
            self._learn(new)
            rows[places] = np.fromiter(map(self.words.__getitem__, new), np.int64, len(new))
        rows = rows[parts.indices.to_numpy()].reshape(2, -1).T.reshape(-1)
        first = self.starts[rows]
        sizes = self.starts[rows + 1] - first
        ends = np.cumsum(sizes)
        return self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + sizes, sizes)], ends[1::2]
