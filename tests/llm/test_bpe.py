"""Test the BPE codec against ``tokenizers`` and the transducer against sequential merging."""

import hashlib
import os
import random
from itertools import count, islice

import numpy as np
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from pumpledger.llm import queries
from pumpledger.llm.bpe import BytePairCodec, Decoder
from pumpledger.llm.transducer import Transducer
from tests.comparing import assert_rows_equal, create_df
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, read_documents


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def apply_merges_sequentially(symbols: list[int], merges: list[tuple]) -> list[int]:
    for left, right, merged in merges:
        result = []
        for symbol in symbols:
            if symbol == right and result[-1:] == [left]:
                result[-1] = merged
            else:
                result.append(symbol)
        symbols = result
    return symbols


@pytest.mark.parametrize("seed", range(30))
def test_transducer_matches_sequential_bpe_for_random_merges(seed):
    rng, pair_to_id = random.Random(seed), {}
    while len(pair_to_id) < seed % 12:
        vocab_size = 2 + len(pair_to_id)
        pair_to_id.setdefault(
            (rng.randrange(vocab_size), rng.randrange(vocab_size)), vocab_size
        )
    merges = [(*pair, merged) for pair, merged in pair_to_id.items()]
    words = [rng.choices([0, 1], k=length) for length in (*range(1, 40), 3000)]
    actual = Transducer(merges).encode_words(
        np.concatenate(words), np.array([*map(len, words)])
    )
    assert actual.to_pylist() == [
        apply_merges_sequentially(word, merges) for word in words
    ]


def test_lookahead_covers_merge_chain_where_last_byte_determines_first_token():
    merges = [(byte, byte + 1, 100 + byte) for byte in reversed(range(20))]
    transducer = Transducer(merges)
    assert transducer.lookahead == 20
    for padding in range(45):
        for word in (
            [99] * padding + [*range(length)] + [99] * 50 for length in (20, 21)
        ):
            assert list(transducer.stream(word)) == apply_merges_sequentially(
                word, merges
            )


def test_stream_emits_tokens_with_bounded_delay_on_infinite_input():
    transducer = Transducer([(0, 1, 2)])
    read_counter = count()
    infinite_word = (position % 2 for position in read_counter)
    assert list(islice(transducer.stream(infinite_word), 500)) == [2] * 500
    assert next(read_counter) <= 1000 + transducer.window


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="later merge"):
        Transducer([(2, 0, 3), (0, 1, 2)])


def test_decoder_buffers_incomplete_utf8_sequence():
    decoder = Decoder({0: b"a\xf0\x9f", 1: b"\x98", 2: b"\x80", 4: b"\xc3"})
    blocks = [np.array([token_id]) for token_id in (0, 1, 3, 99, -1, 2, 4)]
    assert list(decoder.stream(blocks)) == ["a", "", "", "", "", "😀", "", "�"]


def test_token_digests_match_reference_tokenizer(spark, odd_corpus):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.TOKENIZER_FILE))
    expected = []
    for document in read_documents(odd_corpus):
        ids = tokenizer.encode(document["text"] or "", add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected.append((document["doc_id"], len(ids), *digests))
    assert_rows_equal(queries.token_digests(spark, odd_corpus), expected)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_codec_matches_reference_tokenizer_on_random_unicode(spark, name):
    rng = random.Random(5)
    alphabets = [range(0x180), range(0x3000), range(0x1F300, 0x1F700)]
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "".join(
            rng.choice([chr(rng.choice(code_points)), *" 's1"]) for _ in range(length)
        )
        for code_points in alphabets
        for length in (*range(60), 150_000)
    ]
    path = get_tokenizer_path(name)
    codec = BytePairCodec(path)
    tokenizer = Tokenizer.from_file(path)
    encoded_df = codec.encode_documents(create_documents_df(spark, texts))
    ids = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    decoded = tokenizer.decode_batch(ids, skip_special_tokens=False)
    assert_rows_equal(
        encoded_df.withColumn("text", codec.decode(col("ids"))),
        zip(count(), ids, decoded),
    )
    assert (decoded == texts) == name.startswith("byte")


def test_readable_decode_returns_normalised_words(spark):
    codec = queries.load_standard_codec()
    ids_df = codec.encode_documents(
        create_documents_df(spark, ["Grüße,  WELT 😀"])
    ).select("ids")
    ids_df = ids_df.union(create_df(spark, "ids array<int>", [(None,), ([None],)]))
    decoded_df = ids_df.select(codec.decode(col("ids"), readable=True))
    assert_rows_equal(decoded_df, [("grüße , welt 😀 ",), ("",), ("",)])
