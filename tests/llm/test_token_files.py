"""Test that token files preserve the tokenizer's IDs in full scans and per-document lookups."""

import io
import os
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from sensorlake.llm.seekable import CorruptFileError, FrameReader, FrameWriter
from sensorlake.llm.token_files import read_token_files, write_token_files
from sensorlake.llm.tokenizing import Encoder
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    encode_valid_rows,
    generate_text,
    with_edge_case_rows,
)

ROWS = with_edge_case_rows(
    [*(generate_text(n, 5 * n) for n in range(60)), "It's <|endoftext|>  here.\n\n"]
)
EDGE_CASE_FRAGMENTS = [
    *" \n\t  　\x85\x1c'.!1é中a",
    "  ",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]


def load_reference_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def build_expected_rows(rows, tokenizer_file: str, end_id: int) -> list[tuple]:
    doc_ids, texts = zip(*sorted(encode_valid_rows(rows)))
    encode = load_reference_tokenizer(tokenizer_file).encode
    token_ids = [
        [*encode(text.decode(), add_special_tokens=False).ids, end_id] for text in texts
    ]
    packed = [np.array(doc_tokens, "<u4").tobytes() for doc_tokens in token_ids]
    return list(
        zip(
            doc_ids,
            accumulate(map(len, token_ids), initial=0),
            map(len, token_ids),
            packed,
        )
    )


def test_per_word_encoding_matches_reference_tokenizer(tokenizer_file):
    encoder = Encoder(Path(tokenizer_file).read_text(encoding="utf-8"), "<u2")
    encode = load_reference_tokenizer(tokenizer_file).encode

    @settings(deadline=None, max_examples=500)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
            min_size=1,
        )
    )
    def assert_matches_reference(texts):
        actual = [
            np.frombuffer(ids, "<u2").tolist()
            for ids in encoder.encode(pa.array(texts))
        ]
        assert actual == [encode(text, add_special_tokens=False).ids for text in texts]

    assert_matches_reference()


@pytest.mark.parametrize(
    ("name", "end_id"), [("byte_bpe_50k", 2), ("word_bpe_49k", 70_000)]
)
def test_round_trip_preserves_token_ids(spark, tokenizer_file, at, name, end_id):
    tokenizer_path = os.path.join(os.path.dirname(tokenizer_file), f"{name}.json")
    output_dir = at("100% ids")
    manifest = write_token_files(
        make_documents_df(spark, ROWS),
        output_dir,
        tokenizer_path,
        end_id,
        file_bytes=2_000,
    )
    # A lost executor can leave an orphan file that is not listed in the manifest.
    Path(output_dir, "tokens-unfinished.zst").write_bytes(b"half")
    assert manifest.count() > 6
    assert_same_rows(
        read_token_files(spark, output_dir),
        build_expected_rows(ROWS, tokenizer_path, end_id),
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents_df(spark, ROWS), output_dir, tokenizer_path, end_id
        )


def test_reads_only_requested_frames(spark, tokenizer_file, at):
    manifest = write_token_files(
        make_documents_df(spark, ROWS), at("ids"), tokenizer_file, 2
    )
    first_file = Path(at("ids"), manifest.orderBy("start").first().file)
    # Deliberately corrupt the first document's frame.
    first_file.write_bytes(b"\0" + first_file.read_bytes()[1:])
    expected = build_expected_rows(ROWS, tokenizer_file, 2)[1:50:12]
    assert_same_rows(
        read_token_files(spark, at("ids"), [-99, *(row[0] for row in expected)]),
        expected,
    )
    with pytest.raises(PythonException, match="Frame 0"):
        read_token_files(spark, at("ids")).collect()


def test_empty_input_writes_no_token_files(spark, tokenizer_file, at):
    assert write_token_files(
        make_documents_df(spark, []), at("ids"), tokenizer_file, 2
    ).isEmpty()
    assert read_token_files(spark, at("ids")).isEmpty()


def test_file_is_standard_zstd_and_checksums_detect_corruption():
    stream = io.BytesIO()
    writer = FrameWriter(stream)
    for content in (b"first", b"", b"second"):
        writer.add(content)
    writer.finish(b"note")
    compressed = stream.getvalue()
    zstd_reader = zstandard.ZstdDecompressor().stream_reader(
        compressed, read_across_frames=True
    )
    assert zstd_reader.read() == b"firstsecond"

    # Deliberately corrupt the first frame and the note.
    reader = FrameReader(
        io.BytesIO(compressed.replace(b"first", b"fjrst").replace(b"note", b"nose"))
    )
    assert reader.frame(2) == b"second"
    truncated = io.BytesIO(compressed[:-1])
    for read in (lambda: reader.frame(0), reader.note, lambda: FrameReader(truncated)):
        with pytest.raises(CorruptFileError):
            read()
