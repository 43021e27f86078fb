"""Byte-pair encoding and decoding of whole corpora with a tokenization automaton.

The automaton is compiled once and broadcast; its size scales with the vocabulary, not the corpus. Tasks encode each
distinct space-delimited segment once and reuse the result, with no shuffle. The `tokenizers` library only handles
normalization and pre-tokenization, so that its Unicode tables apply. It is never given the vocabulary or the merges.
"""

import json
import re
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from casemill.llm.automaton import TokenAutomaton
from casemill.llm.batches import Batches, map_batches, map_texts

# Byte-level vocabularies map these bytes to the same Latin-1 character, and all others to characters from U+0100 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_OTHER_BYTES = sorted(set(range(0x100)) - set(_PRINTABLE_BYTES))
_SYMBOL_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + offset): byte for offset, byte in enumerate(_OTHER_BYTES)
}

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(0x100), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)

_SLICE_BYTES = 1 << 20
_CACHE_BYTES = 48 << 20


@dataclass(frozen=True)
class BytePairCodec:
    """A compiled BPE tokenizer: the `automaton`, the `labels` that ids decode to, and the pre-tokenizer config."""

    automaton: TokenAutomaton
    special_ids: dict[str, int]
    word_splitter: str
    labels: pa.BinaryArray
    separator: bytes

    @classmethod
    def from_file(cls, path: str | Path) -> "BytePairCodec":
        """Compile a byte-level BPE file in `tokenizers` format. Truncation and padding settings are ignored."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(config)
        model = config["model"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        automaton = TokenAutomaton.compile(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        if (
            not _SYMBOL_TO_BYTE.keys()
            <= automaton.inner.keys() & automaton.final.keys()
        ):
            raise ValueError("the vocabulary must have a token for every byte")

        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        tokens = {
            token_id: token
            for token, token_id in (model["vocab"] | special_ids).items()
        }
        to_bytes, separator = (
            (_token_to_bytes, b"") if config["decoder"] else (str.encode, b" ")
        )
        labels = [
            to_bytes(tokens[token_id]) if token_id in tokens else None
            for token_id in range(max(tokens) + 1)
        ]
        splitter = {step: config[step] for step in ("normalizer", "pre_tokenizer")}
        splitter["model"] = {"type": "WordLevel", "vocab": {}, "unk_token": ""}
        return cls(
            automaton,
            special_ids,
            json.dumps(splitter),
            pa.array(labels, pa.binary()),
            separator,
        )

    def encode(self, docs: DataFrame, decoded: bool = False) -> DataFrame:
        """Tokenize each row's full text and return `doc_id` and `ids`. Null or empty text gives an empty list.

        Special tokens are recognized in the text but never added. If `decoded` is true, a `decoded` column holds the
        result of `decode`, without a second round trip to Python. Duplicate rows and null document ids are encoded
        normally, extra columns are ignored, and empty input returns no rows.
        """
        codec_bc = docs.sparkSession.sparkContext.broadcast(self)

        def encode_texts(texts: list[str]) -> list:
            ids = codec_bc.value._encode_texts(texts)
            return [ids, codec_bc.value._decode_lists(ids)] if decoded else [ids]

        output_ddl = "ids array<int>, decoded string" if decoded else "ids array<int>"
        return map_texts(
            docs.select("doc_id", "text"), encode_texts, output_ddl, _SLICE_BYTES
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode each row's `ids` and return `doc_id` and `decoded`.

        Tokens are converted back to text if the tokenizer has a byte-level decoder, and joined with spaces otherwise.
        Null and unknown ids are skipped, and a null list decodes to an empty string.
        """
        codec_bc = encoded.sparkSession.sparkContext.broadcast(self)
        ids_df = encoded.select("doc_id", "ids")

        def decode_batches(batches: Batches) -> Batches:
            for batch in batches:
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "decoded": codec_bc.value._decode_lists(batch["ids"]),
                    }
                )

        return map_batches(
            ids_df,
            decode_batches,
            StructType([ids_df.schema["doc_id"]]).add("decoded", "string"),
        )

    def _encode_texts(self, texts: list[str]) -> pa.ListArray:
        segments, text_offsets = _split_at_spaces(texts)
        dict_encoded = segments.dictionary_encode()
        ids = self._stretch_encoder.encode(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def _decode_lists(self, id_lists: pa.ListArray) -> pa.StringArray:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        labels = self.labels.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.labels)))
        )
        offsets = np.cumsum([0, *id_lists.value_lengths().fill_null(0).to_numpy()])
        offsets -= np.searchsorted(
            np.flatnonzero(labels.is_null().to_numpy(zero_copy_only=False)), offsets
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, labels.drop_null()), self.separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    @cached_property
    def _stretch_encoder(self) -> "_StretchEncoder":
        """The segment encoder, created lazily on each worker and reused across tasks with the broadcast codec."""
        return _StretchEncoder(self)


class _StretchEncoder:
    """Encodes UTF-8 segments and caches the results. When the cache is full, only the latest batch is retained."""

    def __init__(self, codec: BytePairCodec):
        splitter = Tokenizer.from_str(codec.word_splitter)
        self._normalize = (
            splitter.normalizer.normalize_str if splitter.normalizer else str
        )
        self._split = splitter.pre_tokenizer.pre_tokenize_str
        self._encode_word = codec.automaton.encode
        self._special_ids = codec.special_ids
        longest_first = sorted(codec.special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._stretches = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, segments: pa.Array) -> pa.ListArray:
        """Return the token ids of each segment. `segments` must not contain duplicates."""
        input_idx = pc.index_in(self._stretches, segments).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_idx >= 0)
        cache_idx = np.full(len(segments), -1)
        cache_idx[input_idx[hits]] = hits
        misses = segments.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._stretches) + np.arange(len(misses))

        self._stretches = pa.concat_arrays([self._stretches, misses])
        self._ids = pa.concat_arrays(
            [
                self._ids,
                pa.array(map(self._encode_one, misses.to_pylist()), self._ids.type),
            ]
        )
        ids = self._ids.take(cache_idx)
        if self._stretches.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._stretches, self._ids = segments, ids
        return ids

    def _encode_one(self, segment: bytes) -> list[int]:
        ids = []
        for piece in self._specials.split(segment.decode()):
            if piece in self._special_ids:
                ids.append(self._special_ids[piece])
            else:
                for word, _ in self._split(self._normalize(piece)):
                    ids += self._encode_word(word)
        return ids


def _split_at_spaces(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """Split the texts before each space that ends a whitespace run. No word spans such a boundary.

    Returns the segments and an offsets array: the index of each text's first segment, then the total segment count.
    """
    encoded = [text.encode() for text in texts]
    data = np.frombuffer(b"".join([*encoded, b" "]), np.uint8)
    byte_offsets = np.cumsum([0, *map(len, encoded)])
    is_boundary = (data == ord(" ")) & ~np.roll(_IS_WHITESPACE_LEAD_BYTE.take(data), -1)
    is_boundary[byte_offsets] = True
    bounds = np.flatnonzero(is_boundary)
    segments = pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )
    return segments, np.searchsorted(bounds, byte_offsets)


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(_SYMBOL_TO_BYTE.get, token))
        if _SYMBOL_TO_BYTE.keys() >= set(token)
        else token.encode()
    )


def _check_supported(config: dict[str, Any]) -> None:
    """Raise ValueError if the config has options that would make our output differ from the `tokenizers` library's."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    if model["type"] != "BPE" or steps[-1].get("type") != "ByteLevel":
        raise ValueError("only byte-level BPE is supported")
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        raise ValueError("only the byte-level decoder is supported")
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    for token in config["added_tokens"]:
        unsupported += [
            name
            for name in ("single_word", "lstrip", "rstrip", "normalized")
            if token[name]
        ]
        unsupported += ["blanks in added tokens"] if " " in token["content"] else []
    if unsupported:
        raise ValueError(
            f"unsupported tokenizer options: {', '.join(sorted(set(unsupported)))}"
        )
