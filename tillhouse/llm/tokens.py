"""Turn texts into token ids with the ``tokenizers`` library, asking it about each word only once.

A byte-level BPE tokenizer never merges across the start of a word, so a text's ids are those of
its pieces in a row. Most pieces have been seen before, and looking them up is several times
faster than encoding them. Other kinds of tokenizer get each text whole.
"""

import json
import os
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillhouse.llm.arrays import Ragged

ID_TYPE = np.dtype("<u4")
TEXT_CHUNK_BYTES = 2 << 20
MAX_CACHE_BYTES = 96 << 20

_BYTES_PER_ENTRY = 128
_PIECES_PER_CALL = 256
# The UTF-8 of all white space beyond ASCII starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def default_tokenizer_path() -> str:
    """The 50,000-id byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_tokenizer_definition(path: str | None) -> str:
    """A tokenizer file's content, which travels with the tasks so that executors need no copy."""
    return Path(path or default_tokenizer_path()).read_text(encoding="utf-8")


class TextEncoder:
    """Encodes texts without special tokens and appends ``end_id`` to each."""

    def __init__(self, definition: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

        settings = json.loads(definition)
        self._by_piece = _is_plain_byte_level(settings)
        if self._by_piece:
            added = {
                token["id"]: token["content"].encode()
                for token in settings["added_tokens"]
            }
            spelled = {
                id: token for token, id in settings["model"]["vocab"].items()
            } | added
            self._token_bytes = np.zeros(max(spelled) + 1, np.int64)
            self._token_bytes[list(spelled)] = [
                len(token) for token in spelled.values()
            ]
            self._opens_word = np.arange(256) > ord(" ")
            self._opens_word[
                [*_UNICODE_SPACE_LEAD_BYTES, *[token[0] for token in added.values()]]
            ] = False

    def encode(self, texts: pa.Array) -> Ragged:
        ids = (
            self._encode_pieces(texts)
            if self._by_piece
            else self._encode(texts.to_pylist())
        )
        ended = np.insert(ids.values, ids.offsets[1:], self._end_id)
        return Ragged.of_sizes(ended, ids.sizes + 1)

    def _encode(self, texts: list[str]) -> Ragged:
        # One text at a time keeps the library on the task's own core.
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in texts
        )
        ids = [np.array(encoding.ids, ID_TYPE) for encoding in encodings]
        return Ragged.of_sizes(np.concatenate(ids), [len(one) for one in ids])

    def _encode_pieces(self, texts: pa.Array) -> Ragged:
        data, bounds = Ragged.of_bytes(texts)
        is_cut = self._safe_cuts(data)
        is_cut[bounds] = True
        cuts = np.flatnonzero(is_cut)
        pieces = Ragged(data, cuts).to_binary().dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self._known_bytes > MAX_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        if unknown := [piece for piece in distinct if piece not in self._known]:
            self._learn(unknown)
        encoded = pa.array([*map(self._known.get, distinct)], pa.large_binary())
        ids, ends = Ragged.of_bytes(encoded.take(pieces.indices))
        return Ragged(
            ids.view(ID_TYPE), ends[np.searchsorted(cuts, bounds)] // ID_TYPE.itemsize
        )

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Where no token can span: before the space of a word, and between a letter and , or ."""
        is_cut = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_cut[spaces[self._opens_word[data[spaces + 1]]]] = True
        is_letter = (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
        is_cut[1:-1] |= is_letter & ((data[1:] == ord(",")) | (data[1:] == ord(".")))
        return is_cut

    def _learn(self, pieces: list[bytes]) -> None:
        """Encode pieces in a row wherever the seam is a safe cut, and split the ids by length."""
        data, seams = Ragged.of_bytes(pa.array(pieces, pa.large_binary()))
        apart = ~self._safe_cuts(data)[seams]
        apart[:-1] |= np.diff(seams) == 1
        apart[::_PIECES_PER_CALL] = True
        texts = Ragged(data, seams[apart]).to_binary().cast(pa.string()).to_pylist()
        ids = self._encode(texts).values
        ends = (
            np.searchsorted(np.cumsum(self._token_bytes[ids]), seams, "right")
            * ID_TYPE.itemsize
        )
        packed = ids.tobytes()
        self._known_bytes += len(data) + len(packed) + _BYTES_PER_ENTRY * len(pieces)
        self._known.update(
            zip(pieces, [packed[a:b] for a, b in pairwise(ends.tolist())])
        )


def _is_plain_byte_level(settings: dict) -> bool:
    """Whether the tokenizer spells out every byte and splits words by the usual pattern."""
    model = settings["model"]
    splitter = settings["pre_tokenizer"] or {}
    affixes = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        settings["normalizer"] is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(map(model.get, affixes))
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" ,.")
            for token in settings["added_tokens"]
        )
    )
