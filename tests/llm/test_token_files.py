import io
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import zstandard
from tokenizers import Tokenizer

from heliolog.llm import queries
from heliolog.llm.seekable import CorruptFileError, FrameReader, write_frames
from heliolog.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    create_documents_df,
    generate_text,
)


@pytest.fixture(scope="module")
def tokenizer_file():
    return queries.get_tokenizer_path(queries.WORD_BPE_FILE)


def encode_to_bytes(texts, tokenizer_path):
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch_fast(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 2], "<u4").tobytes() for encoding in encodings]


def build_small_file():
    buffer = io.BytesIO()
    write_frames(
        buffer,
        [(None, np.arange(3)), (7, np.array([70_000])), (9, np.arange(50))],
        4,
        3,
    )
    return buffer.getvalue()


def test_standard_zstd_decompressor_reads_token_ids():
    reader = zstandard.ZstdDecompressor().stream_reader(
        build_small_file(), read_across_frames=True
    )
    assert np.frombuffer(reader.read(), "<u4").tolist() == [0, 1, 2, 70_000, *range(50)]


def test_corruption_is_detected_and_isolated_to_its_frame():
    # Deliberately corrupt the file by flipping one bit in the first document's token IDs.
    corrupted = bytearray(build_small_file())
    corrupted[12] ^= 1
    reader = FrameReader(io.BytesIO(corrupted))
    assert reader.doc_ids == [None, 7, 9] and reader.token_ids(1).tolist() == [70_000]
    with pytest.raises(CorruptFileError, match="checksum"):
        reader.token_ids(0)
    for truncate_at in (3, -1):
        with pytest.raises(CorruptFileError, match="seek table"):
            FrameReader(io.BytesIO(build_small_file()[:truncate_at]))


def test_writes_edge_case_rows_in_doc_id_order(
    spark, odd_docs, no_docs, tokenizer_file, tmp_path
):
    path = str(tmp_path / "odd tokens")
    write_token_files(odd_docs, path, tokenizer_file, 2, word_by_word=True)
    stored = read_token_files(spark, path).toArrow().sort_by("start").to_pydict()
    doc_ids, texts = zip(*(row[:2] for row in EDGE_CASE_ROWS))
    expected = Counter(zip(doc_ids, encode_to_bytes(texts, tokenizer_file)))
    assert Counter(zip(stored["doc_id"], stored["packed_ids"])) == expected
    assert stored["doc_id"] == [
        None,
        None,
        *sorted(n for n in doc_ids if n is not None),
    ]
    assert stored["start"] == [0, *np.cumsum(stored["n_tokens"][:-1])]

    write_token_files(no_docs, str(tmp_path / "none"), tokenizer_file, 2)
    assert read_token_files(spark, str(tmp_path / "none")).isEmpty()


def test_reads_only_requested_documents(spark, tokenizer_file, tmp_path):
    rows = [(n, generate_text(30, n)) for n in range(200)]
    write_token_files(
        create_documents_df(spark, rows), str(tmp_path), tokenizer_file, 2
    )
    first_file, *middle_files, last_file = sorted(tmp_path.glob("*.zst"))
    # Deliberately corrupt the middle files and add an orphan file, as a failed task would leave.
    for file in [*middle_files, tmp_path / "part-000000-lost.zst"]:
        file.write_bytes(b"junk")
    packed_ids = encode_to_bytes([text for _, text in rows], tokenizer_file)
    assert middle_files and collect_multiset(
        read_token_files(spark, str(tmp_path), [199, 1, 555])
    ) == {
        (
            n,
            sum(map(len, packed_ids[:n])) // 4,
            len(packed_ids[n]) // 4,
            packed_ids[n],
        ): 1
        for n in (1, 199)
    }


def test_corpus_checksums_match_reference(spark, corpus_dir, tokenizer_file):
    docs = (
        pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    packed_ids = encode_to_bytes(docs["text"], tokenizer_file)
    token_counts = [len(data) // 4 for data in packed_ids]
    expected = zip(
        docs["doc_id"],
        np.cumsum([0, *token_counts]),
        token_counts,
        map(zlib.crc32, packed_ids),
    )
    assert collect_multiset(queries.token_file_contents(spark, corpus_dir)) == Counter(
        expected
    )
