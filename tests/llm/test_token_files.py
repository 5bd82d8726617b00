"""Tests that bit-packed token files round-trip the exact IDs from the reference tokenizer."""

from __future__ import annotations

import json
import sys
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from sparkmart.errors import PublishConflictError
from sparkmart.llm import encoding
from sparkmart.llm.bitpacking import PackedReader, PackedWriter, bits_for, pack, unpack
from sparkmart.llm.encoding import (
    BatchEncoder,
    supports_word_level_encoding,
    load_tokenizer,
)
from sparkmart.llm.token_files import read_token_files, write_token_files
from tests.llm.samples import documents, make_edge_case_rows, generate_text

TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json"]
# Synthetic fragments: whitespace variants, combining marks and letters, and special strings.
EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x01\x0b\x0c\x1c\x85\xa0\u2003\u0301'İΣ\u1100\u1161\u11a8",
    *("'s", "'re", "<|endoftext|>", "ab", "1"),
]


@pytest.fixture(scope="module")
def word_tokenizer():
    return load_tokenizer(TOKENIZERS[0])


@pytest.mark.parametrize("bits", range(1, 33))
def test_pack_matches_little_endian_integer_encoding(bits):
    ids = np.append(
        np.random.default_rng(bits).integers(0, 1 << bits, 20), (1 << bits) - 1
    )
    packed_int = sum(
        int(token_id) << position * bits for position, token_id in enumerate(ids)
    )
    assert pack(ids, bits) == packed_int.to_bytes(3 * bits, "little")
    assert unpack(pack(ids, bits), bits).tolist() == [*ids, 0, 0, 0]


def test_bit_width_is_minimum_required_for_max_id():
    assert list(map(bits_for, (0, 1, 2, 31_999, 65_535, 65_536))) == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]
    with pytest.raises(ValueError):
        pack(np.array([8]), 3)


def test_reads_token_ranges_within_and_across_blocks():
    ids = np.arange(100, dtype=np.int32)
    sink = pa.BufferOutputStream()
    writer = PackedWriter(sink, bits=7, block_ids=12)
    writer.add([4], np.array([30]), ids[:30])
    writer.add([5, 9], np.array([1, 69]), ids[30:])
    writer.finish()
    reader = PackedReader(pa.BufferReader(sink.getvalue()))
    assert (reader.doc_ids.tolist(), reader.starts.tolist()) == (
        [4, 5, 9],
        [0, 30, 31, 100],
    )
    for start, stop in [(0, 100), (11, 13), (12, 24), (99, 100)]:
        assert reader.tokens(start, stop).tolist() == list(range(start, stop))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_word_level_encoding_matches_full_text_encoding(word_tokenizer, texts):
    ids, offsets = BatchEncoder(word_tokenizer).encode(pa.array(texts))
    expected = [
        word_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_word_cache_eviction_preserves_token_ids(word_tokenizer, monkeypatch):
    monkeypatch.setattr(encoding, "_REMEMBERED_BYTES", 3000)
    encoder = BatchEncoder(word_tokenizer)
    for text in (generate_text(seed % 3, 50) for seed in range(9)):
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == word_tokenizer.encode(text).ids
        )


def assert_matches_reference_tokenizer(
    encoder: BatchEncoder, tokenizer: Tokenizer, texts: list[str]
) -> None:
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_stem_is_encoded_once_regardless_of_capitalisation_and_punctuation(
    word_tokenizer,
):
    encoder = BatchEncoder(word_tokenizer)
    encoder._tokenizer = spy = Mock(wraps=word_tokenizer)
    for text in ("Quokka wombat, quokka. Wombat", "Quokka?! wombat; quokka"):
        assert_matches_reference_tokenizer(encoder, word_tokenizer, [text])
    tokenizer_inputs = [
        text for call in spy.encode_batch_fast.call_args_list for text in call.args[0]
    ]
    assert [text for text in tokenizer_inputs if any(map(str.isalpha, text))] == [
        "quokka wombat"
    ]


def test_stem_encoding_matches_reference_for_all_lowercase_letters(word_tokenizer):
    characters = pa.array(
        map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)])
    )
    letters = characters.filter(
        pc.match_substring_regex(characters, r"\p{Ll}")
    ).to_pylist()
    texts = [
        f"{char} J{char}. a{char}{char}b, İ{char}İ. {char}'s ({char})!"
        for char in letters
    ]
    assert_matches_reference_tokenizer(
        BatchEncoder(word_tokenizer), word_tokenizer, texts
    )


@pytest.mark.parametrize(
    "change",
    [
        lambda config: config["normalizer"]["normalizers"].pop(),
        lambda config: config["normalizer"]["normalizers"][0].update(type="NFD"),
        lambda config: config["pre_tokenizer"]["pretokenizers"].pop(),
        lambda config: config["added_tokens"][0].update(content="Word."),
    ],
    ids=["cased", "decomposing", "unknown letters", "added word"],
)
def test_encoding_matches_reference_for_modified_tokenizer_configs(
    word_tokenizer, change
):
    config = json.loads(word_tokenizer.to_str())
    config["model"]["vocab"]["\x01</w>"] = word_tokenizer.get_vocab_size()
    change(config)
    tokenizer = Tokenizer.from_str(json.dumps(config))
    assert_matches_reference_tokenizer(
        BatchEncoder(tokenizer), tokenizer, ["Word. да café, été", "word aя"]
    )


def test_word_level_encoding_requires_tokenizer_that_drops_whitespace():
    assert [
        supports_word_level_encoding(load_tokenizer(name)) for name in TOKENIZERS
    ] == [True, False]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_edge_case_rows_round_trip_in_doc_id_order(spark, odd_docs, tmp_path, name):
    folder = str(tmp_path / "a b%20c")
    write_token_files(
        odd_docs, folder, end_id=1, tokenizer=name, files=3, block_ids=1000
    )
    expected = []
    start = 0
    tokenizer = load_tokenizer(name)
    for doc_id, text in sorted(
        (i, text or "") for i, text, *_ in make_edge_case_rows() if i is not None
    ):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        expected.append((doc_id, start, len(ids), ids))
        start += len(ids)
    assert sorted(map(tuple, read_token_files(spark, folder).collect())) == expected

    filtered_df = read_token_files(
        spark, folder, doc_ids=[5, 8, 99], as_bytes=True
    ).orderBy("start")
    actual = [np.frombuffer(row.ids, "<u4").tolist() for row in filtered_df.collect()]
    assert actual == [ids for doc_id, *_, ids in expected if doc_id in (5, 8)]


def test_empty_input_writes_empty_dataset_that_cannot_be_overwritten(
    spark, no_docs, target
):
    assert write_token_files(no_docs, target, end_id=1).isEmpty()
    assert read_token_files(spark, target).isEmpty()
    with pytest.raises(PublishConflictError):
        write_token_files(no_docs, target, end_id=1)


def test_detects_corrupt_token_file(spark, target):
    write_token_files(documents(spark, [(1, generate_text(1, 99))]), target, end_id=1)
    (file,) = Path(target).glob("*.tokens")
    # Deliberately corrupt the file by overwriting its first four bytes.
    file.write_bytes(b"????" + file.read_bytes()[4:])
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, target).collect()
