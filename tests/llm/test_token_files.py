"""Token files against the tokenizer itself, and how the files are laid out."""

from __future__ import annotations

import glob
import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from floorline.llm import token_files
from floorline.session import run_folder

TOKENIZER = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


def with_model(file: str):
    with open(file, "rb") as opened:
        return token_files.Encoder(opened.read(), 0), Tokenizer.from_file(file)


ENCODERS = {name: with_model(f"{os.environ['TOKENIZER_DIR']}/{name}") for name in ("byte_bpe_50k.json", "word_bpe_49k.json")}


@pytest.fixture(scope="module")
def written(spark):
    texts = ["", None, "One two three.", "Ünï çødé 漢字 🙂", "\x00\r\n\t ", "word " * 300_000, "x" * 5_000, "same", "same"]
    rows = [((i * 37) % 400 - 5, texts[i % len(texts)] if i < 30 else f"Text {i} of the test.", 1, "clash") for i in range(400)]
    rows += [(None, "without id", 1, "clash"), rows[2], rows[2]]
    path = f"{run_folder(spark, 'token_files_test')}/tokens"
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string, tokens int, start string"), path, TOKENIZER)
    return rows, path


def test_files_hold_every_id_in_order(spark, written):
    rows, path = written
    model = Tokenizer.from_file(TOKENIZER)
    want, start = [], 0
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = [*model.encode(text or "", add_special_tokens=False).ids, 0]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    got = token_files.with_starts(token_files.read_token_files(spark, path), token_files.ids_crc32().alias("crc")).collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == want


def test_metadata_and_single_documents_are_read_without_the_rest(spark, written):
    _, path = written
    files = sorted(glob.glob(f"{path.removeprefix('file:')}/*.parquet"))
    last = None
    for file in files:
        data = pq.ParquetFile(file)
        group = data.metadata.row_group(0)
        columns = {group.column(i).path_in_schema.split(".")[0]: group.column(i) for i in range(group.num_columns)}
        assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings and "DELTA_BINARY_PACKED" in columns["n_tokens"].encodings
        assert columns["tokens"].has_dictionary_page
        assert all(column.has_offset_index for column in columns.values()) and columns["doc_id"].has_column_index
        ids = [i for i in data.read(["doc_id"])["doc_id"].to_pylist() if i is not None]
        assert ids == sorted(ids) and (last is None or ids[0] >= last)
        last = ids[-1]
    one = token_files.read_token_files(spark, path).where("doc_id = 300").select("doc_id", "n_tokens")
    plan = one._jdf.queryExecution().toString()
    assert "EqualTo(doc_id,300)" in plan and "ReadSchema: struct<doc_id:bigint,n_tokens:bigint>" in plan


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text(st.sampled_from(" \t\n\r\x1c\x85\xa0\u180e\u2003\u3000ab'sé漢7.<|>\u0301\u200b🙂") | st.characters(exclude_categories=["Cs"]), max_size=30), max_size=4))
def test_word_by_word_ids_are_those_of_whole_texts(texts):
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encode, model = ENCODERS[name]
        assert encode(pa.array(texts, pa.string())).to_pylist() == [[*model.encode(t, add_special_tokens=False).ids, 0] for t in texts]


def test_empty_table(spark):
    path = f"{run_folder(spark, 'token_files_test')}/empty"
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, TOKENIZER)
    assert token_files.with_starts(token_files.read_token_files(spark, path), token_files.ids_crc32().alias("crc")).collect() == []
