"""Encode and decode text using a byte-level BPE tokenizer file.

Files use the JSON format of the ``tokenizers`` package, which is only used to normalize and
pre-tokenize text with the file's own Unicode rules. Words stream through ``transducer.Transducer``
in bounded batches, and tokens are decoded with an incremental UTF-8 decoder.
"""

import codecs
import json
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from tokenizers import Tokenizer

from pumpledger.llm.batches import map_texts, slice_by_size
from pumpledger.llm.transducer import Transducer

_BYTES_PER_BATCH = 2_000_000
_WORDS_PER_BATCH = 400_000
_TOKENS_PER_BATCH = 8_192

# Pre-tokenization regex for byte-level tokenizer files that do not define their own.
_DEFAULT_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Latin letters and common punctuation, whose properties are stable across Unicode versions.
_LATIN = "".join(map(chr, [*range(0x180), *range(0x2010, 0x2028)]))
_NON_LATIN_PATTERN = re.compile(f"[^{re.escape(_LATIN)}]")
# Matches about 65,000 characters, extended to the next word end that is followed by a space.
_CHUNK_PATTERN = re.compile(r".{1,65536}.*?(?:(?<=\S)(?= )|\Z)", re.DOTALL)


class Decoder:
    """Streaming token id decoder that buffers up to three bytes of an incomplete character.

    Unknown ids are skipped, and invalid UTF-8 sequences are replaced with U+FFFD.
    """

    def __init__(self, id_to_bytes: dict[int, bytes]):
        self._unknown = max(id_to_bytes) + 1
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(self._unknown + 1)]
        )

    def stream(self, batches: Iterable[np.ndarray]) -> Iterator[str]:
        """Decode incrementally, yielding the characters completed by each batch of ids."""
        utf8_decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in batches:
            token_bytes = self._spellings.take(
                np.minimum(ids.astype(np.uint32), self._unknown)
            )
            yield utf8_decoder.decode(_joined(token_bytes).tobytes())
        yield utf8_decoder.decode(b"", final=True)


class BytePairCodec:
    """Encodes and decodes columns according to a tokenizer file.

    No tokens are added and no padding or truncation is applied. Special token strings map to their
    ids. The file is read on the driver, and the required state is serialized to tasks.
    """

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        spec = json.loads(tokenizer.to_str())
        model = spec["model"]
        _check_supported(spec)
        self._vocabulary = vocabulary = model["vocab"]
        self._word_end = model["end_of_word_suffix"] or ""
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._has_decoder = spec["decoder"] is not None
        self._splitter = _PreTokenizer(tokenizer, spec)
        self._inner_bytes = np.array([vocabulary[c] for c in _bytes_to_unicode()])
        self._last_bytes = np.array(
            [vocabulary[c + self._word_end] for c in _bytes_to_unicode()]
        )
        self.transducer = Transducer(
            [
                (vocabulary[a], vocabulary[b], vocabulary[a + b])
                for a, b in model["merges"]
            ]
        )

    def encode(self, text: Column) -> Column:
        """Encode text as an array of token ids. Null or empty text yields an empty array."""
        return map_texts(text, self._encode_all, "array<int>", _BYTES_PER_BATCH)

    def encode_documents(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``ids`` for every row, including duplicates, without a shuffle."""
        return docs.select("doc_id", self.encode(col("text")).alias("ids"))

    def decode(self, ids: Column, *, readable: bool = False) -> Column:
        """Decode an array of token ids. A null or empty array yields an empty string.

        If the file defines no decoder, the raw token strings are joined with spaces. Set
        ``readable`` to decode their bytes instead, with a space for each end-of-word suffix.
        """
        decode_batch = self._list_decoder(readable)

        @arrow_udf("string")
        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for row_slice in slice_by_size(
                    pc.list_value_length(batch), limit=_WORDS_PER_BATCH
                ):
                    yield decode_batch(batch[row_slice])

        return decode_ids(ids)

    def round_trip(self, text: Column) -> Column:
        """Encode and decode in one Python worker, returning a struct of ``ids`` and ``decoded``."""
        decode_batch = self._list_decoder(readable=False)

        def encode_and_decode(texts: list[bytes]) -> pa.Array:
            ids = self._encode_all(texts)
            return pa.StructArray.from_arrays(
                [ids, decode_batch(ids)], ["ids", "decoded"]
            )

        return_type = "struct<ids:array<int>,decoded:string>"
        return map_texts(text, encode_and_decode, return_type, _BYTES_PER_BATCH)

    def decoder(self, as_bytes: bool = True) -> Decoder:
        """Build a decoder that emits each token's bytes, or its raw string with a leading space."""
        tokens = self._vocabulary | self._special
        if not as_bytes:
            return Decoder(
                {token_id: f" {token}".encode() for token, token_id in tokens.items()}
            )
        char_to_byte = {char: byte for byte, char in enumerate(_bytes_to_unicode())}

        def token_to_bytes(token: str) -> bytes:
            if token in self._special:
                return token.encode()
            stem = token.removesuffix(self._word_end)
            return bytes(map(char_to_byte.get, stem)) + b" " * (stem != token)

        return Decoder(
            {token_id: token_to_bytes(token) for token, token_id in tokens.items()}
        )

    def _list_decoder(self, readable: bool) -> Callable[[pa.ListArray], pa.Array]:
        as_bytes = readable or self._has_decoder
        decoder = self.decoder(as_bytes)

        def decode_row(ids: np.ndarray) -> str:
            starts = range(0, len(ids), _TOKENS_PER_BATCH)
            text = "".join(
                decoder.stream(ids[i : i + _TOKENS_PER_BATCH] for i in starts)
            )
            return text if as_bytes else text.removeprefix(" ")

        def decode_batch(batch: pa.ListArray) -> pa.Array:
            end_offsets = pc.list_value_length(batch).fill_null(0).to_numpy().cumsum()
            flat_ids = batch.flatten().fill_null(-1).to_numpy()
            return pa.array(
                map(decode_row, np.split(flat_ids, end_offsets)[:-1]), pa.string()
            )

        return decode_batch

    def _encode_all(self, texts: list[bytes]) -> pa.Array:
        words = []
        encoded_batches = []
        word_counts = np.zeros(len(texts) + 1, np.int64)
        for i, text in enumerate(texts, start=1):
            for chunk in self._splitter.passages(text.decode(errors="replace")):
                words += chunk
                word_counts[i] += len(chunk)
                if len(words) >= _WORDS_PER_BATCH:
                    encoded_batches.append(self._encode_words(words))
                    words = []
        ids = pa.concat_arrays([*encoded_batches, self._encode_words(words)])
        return pa.ListArray.from_arrays(
            ids.offsets.take(word_counts.cumsum()), ids.values
        )

    def _encode_words(self, words: list[str | bytes]) -> pa.ListArray:
        """Return the token ids of each word, encoding each distinct word only once."""
        indexed = pa.array(
            [*map(_marked, self._special), *words], pa.binary()
        ).dictionary_encode()
        unique_words = indexed.dictionary[len(self._special) :]
        word_bytes = _joined(unique_words)
        lengths = pc.binary_length(unique_words).to_numpy()
        symbols = self._inner_bytes[word_bytes]
        last_indices = lengths.cumsum() - 1
        symbols[last_indices] = self._last_bytes[word_bytes[last_indices]]
        token_ids = self.transducer.encode_words(symbols, lengths)
        special_ids = pa.array(
            [[token_id] for token_id in self._special.values()], token_ids.type
        )
        return pa.concat_arrays([special_ids, token_ids]).take(
            indexed.indices[len(special_ids) :]
        )


class _PreTokenizer:
    """Splits text into special tokens and normalized words.

    Latin text is split directly with the file's regex, which is several times faster than
    ``tokenizers``, provided that both agree on a probe string covering all of ``_LATIN``.
    """

    def __init__(self, tokenizer: Tokenizer, spec: dict):
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        special = sorted((token["content"] for token in spec["added_tokens"]), key=len)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, reversed(special))) or '(?!)'})"
        )
        first_step = spec["pre_tokenizer"].get("pretokenizers", [{}])[0]
        self._pattern = regex.compile(
            first_step.get("pattern", {}).get("Regex", _DEFAULT_SPLIT_PATTERN)
        )
        self._lowers = self._any_words("A") == self._any_words("a")

        probe = "".join(f"It's{c}{c} 12{c}.\n{c}a  {c} " for c in _LATIN)
        words = self._any_words(probe)
        chunks = re.split("(?<=[!-~])(?= )", probe)
        if words != [word for chunk in chunks for word in self._any_words(chunk)]:
            raise ValueError("only tokenizers whose words end at spaces are supported")
        self._knows_latin = words == self._latin_words(probe)

    def passages(self, text: str) -> Iterator[list[str | bytes]]:
        """Yield the words of the text, one chunk at a time."""
        for i, segment in enumerate(self._special.split(text)):
            if i % 2:
                yield [_marked(segment)]
                continue
            for match in _CHUNK_PATTERN.finditer(segment):
                is_latin = self._knows_latin and not _NON_LATIN_PATTERN.search(match[0])
                yield (
                    self._latin_words(match[0])
                    if is_latin
                    else self._any_words(match[0])
                )

    def _latin_words(self, text: str) -> list[str]:
        return self._pattern.findall(text.lower() if self._lowers else text)

    def _any_words(self, text: str) -> list[str]:
        normalized = self._normalizer.normalize_str(text) if self._normalizer else text
        words = self._pre_tokenizer.pre_tokenize_str(normalized)
        return [normalized[start:end] for _, (start, end) in words]


def _marked(special_token: str) -> bytes:
    """Prefix a special token with an invalid UTF-8 byte so that it cannot collide with a word."""
    return b"\xff" + special_token.encode()


def _joined(values: pa.BinaryArray) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of all values."""
    _, offsets, data = values.buffers()
    start, end = np.frombuffer(offsets, np.int32)[
        [values.offset, values.offset + len(values)]
    ]
    return np.frombuffer(data or b"", np.uint8)[start:end]


def _bytes_to_unicode() -> list[str]:
    """Map printable Latin-1 bytes to themselves and the rest to code points from U+0100 onward."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    replacements = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(replacements)) for byte in range(0x100)
    ]


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    if model["type"] != "BPE" or any(model[name] for name in unsupported_options):
        raise ValueError("only plain BPE models are supported")
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if last_step.get("type") != "ByteLevel" or last_step["add_prefix_space"]:
        raise ValueError(
            "only byte-level tokenizers that add no leading space are supported"
        )
