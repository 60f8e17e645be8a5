"""Token ids of a corpus as Parquet files that can be read in part.

Each row is a document: its id, its number of tokens, and its token ids as a list column. Files hold
documents in ascending order of ids, and a file's name follows that order. Token ids are dictionary
encoded (a vocabulary fits into one dictionary, so an id takes 16 bits or fewer), while ids and
counts are delta encoded. Row groups and pages are small enough, and indexed, so that a reader
who wants a few documents fetches their pages only, and one who wants counts reads no tokens.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorline.llm.texts import table
from floorline.session import run_folder

#: Marks the end of each document.
END_ID = 0
#: Text given to the tokenizer at once, in characters; its results take many times the room.
BATCH_CHARS = 1 << 23
#: Words tokenized as one text.
WORDS_AT_ONCE = 500
#: Room for what a worker remembers; once full, it starts again. A million words take about half of it.
KNOWN_BYTES = 64 << 20
#: A space before anything but white space, which is all that Unicode calls so or once did.
WORD_START = r" ([^\s\x0b\x1c-\x1f\x85\xa0\x{1680}\x{180e}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}])"
#: Characters that may stand for a cut where no text of the batch has them: Unicode's private ones.
CUT_MARKS = [chr(c) for c in range(0xE000, 0xF900)]

#: Version 2 pages delta encode whole numbers that have no dictionary.
FORMAT = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#n_tokens": "false",
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "compression": "zstd",
}


def cut_before_words(tokenizer: dict) -> bool:
    """True if a text's ids are those of its pieces, cut before each space that a non-space follows.

    That holds for byte-level vocabularies: their tokens have a space at their start only.
    """
    words = tokenizer.get("pre_tokenizer") or {}
    plain = words.get("type") == "ByteLevel" and words.get("use_regex", True) and not words.get("add_prefix_space") and not tokenizer.get("normalizer")
    return plain and sum(len(token) == 1 for token in tokenizer["model"]["vocab"]) == 256


class Encoder:
    """Turns texts into ids. Where the vocabulary allows it, each different word is tokenized once and remembered."""

    def __init__(self, tokenizer: bytes, end_id: int):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already gives each core a task
        self.model = Tokenizer.from_buffer(tokenizer)
        self.end_id = end_id
        self.by_word = cut_before_words(json.loads(tokenizer))
        vocabulary = self.model.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))  # byte-level tokens have a character a byte

        self.known, self.known_ids = pa.array([], pa.string()), pa.array([], pa.list_(pa.int32()))

    def pieces(self, texts: pa.Array) -> pa.ListArray:
        """Each text cut into the pieces that can be tokenized on their own."""
        mark = next(m for m in CUT_MARKS if not pc.any(pc.match_substring(texts, m)).as_py())
        return pc.split_pattern(pc.replace_substring_regex(texts, WORD_START, rf"{mark} \1") if self.by_word else texts, mark)

    def encoded(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and how many each has."""
        ids = [array("i", e.ids) for e in self.model.encode_batch_fast(texts, add_special_tokens=False)]
        return np.frombuffer(b"".join(ids), np.int32), np.array([len(i) for i in ids], np.int64)

    def encoded_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As ``encoded``, for words with a space before them: a text of many is cut by its tokens' bytes."""
        lots = [words.slice(i, WORDS_AT_ONCE).to_pylist() for i in range(0, len(words), WORDS_AT_ONCE)]
        ids = self.encoded(["".join(lot) for lot in lots])[0]
        word_ends = np.cumsum(pc.binary_length(words).to_numpy(), dtype=np.int64)
        token_ends = np.searchsorted(np.cumsum(self.token_bytes[ids]), word_ends) + 1
        return ids, np.diff(token_ends, prepend=0)

    def learn(self, pieces: pa.Array) -> None:
        """Tokenizes the pieces not met before and remembers them."""
        if self.known.nbytes + self.known_ids.nbytes > KNOWN_BYTES:
            self.known, self.known_ids = self.known[:0], self.known_ids[:0]
        new = pieces.filter(pc.is_null(pc.index_in(pieces, self.known)))
        spaced = pc.match_substring_regex(new, "^" + WORD_START) if self.by_word else pc.is_null(new)
        words, others = new.filter(spaced), new.filter(pc.invert(spaced))
        ids, lengths = map(np.concatenate, zip(self.encoded_words(words), self.encoded(others.to_pylist()), strict=True))
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *lengths]), pa.int32()), pa.array(ids))
        self.known, self.known_ids = pa.concat_arrays([self.known, words, others]), pa.concat_arrays([self.known_ids, lists])

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Each text's ids, the end id last."""
        cut = self.pieces(texts)
        pieces = cut.flatten().dictionary_encode()
        self.learn(pieces.dictionary)
        found = self.known_ids.take(pc.index_in(pieces.dictionary, self.known).take(pieces.indices))
        text_ends = found.offsets.to_numpy()[cut.offsets.to_numpy() - cut.offsets[0].as_py()]
        with_ends = np.insert(found.flatten().to_numpy(), text_ends[1:], self.end_id)
        return pa.ListArray.from_arrays(pa.array(text_ends + np.arange(len(text_ends)), pa.int32()), pa.array(with_ends))


@lru_cache(1)
def encoder(tokenizer: bytes, end_id: int) -> Encoder:
    """The worker's encoder, made once as it takes a third of a second."""
    return Encoder(tokenizer, end_id)


def encoding(tokenizer: bytes, end_id: int):
    """A function for ``mapInArrow`` that turns ``doc_id, text`` into ``doc_id, n_tokens, tokens``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part_of = np.cumsum(pc.utf8_length(batch["text"]).to_numpy(), dtype=np.int64) // BATCH_CHARS
            cuts = [0, *(np.flatnonzero(np.diff(part_of)) + 1).tolist(), len(batch)]
            for start, end in zip(cuts, cuts[1:]):
                part = batch.slice(start, end - start)
                tokens = encoder(tokenizer, end_id)(part["text"])
                yield pa.record_batch([part["doc_id"], tokens.value_lengths().cast(pa.int64()), tokens], ["doc_id", "n_tokens", "tokens"])

    return encode


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Writes the token ids of every whole text, each followed by ``end_id``, to a new folder at ``path``.

    ``tokenizer`` is a file of the tokenizers library on the driver. Documents are in order of
    ``doc_id`` (NULL first), equal ids in an order that depends on their texts only. A NULL text is
    empty: it has the end id only. An empty table gives files without rows. Texts are shuffled once, to
    bring the documents in order. Other columns are not read.
    """
    with open(tokenizer, "rb") as file:
        model = file.read()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    ordered = texts.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(encoding(model, end_id), "doc_id long, n_tokens long, tokens array<int>").write.options(**FORMAT).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, n_tokens, tokens`` as written; filters on ``doc_id`` reach the files' indexes."""
    return spark.read.schema("doc_id long, n_tokens long, tokens array<int>").parquet(path)


def with_starts(files: DataFrame, *columns: Column | str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and the given ``columns`` of ``read_token_files``.

    ``start`` is the number of ids in all documents before this one. It comes from the counts alone: a
    running sum in each file, and the totals of the files before it. ``columns`` should be small, as
    they are shuffled; the tokens themselves are read only if one of them needs it.
    """
    rows = files.select(F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"), "doc_id", "n_tokens", *columns)
    names = [c for c in rows.columns if c not in ("_file", "_row", "doc_id", "n_tokens")]
    sizes = files.select(F.col("_metadata.file_name").alias("_name"), "n_tokens").groupBy("_name").agg(F.sum("n_tokens").alias("_size"))
    before = F.coalesce(F.sum("_size").over(Window.orderBy(F.length("_name"), "_name").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = sizes.select("_name", before.alias("_before"))  # one row a file; names grow longer after task 99,999
    in_file = F.sum("n_tokens").over(Window.partitionBy("_file").orderBy("_row")) - F.col("n_tokens")
    return rows.withColumn("_in_file", in_file).join(offsets, F.col("_file") == F.col("_name")).select(
        "doc_id", (F.col("_before") + F.col("_in_file")).alias("start"), "n_tokens", *names
    )


def ids_crc32(tokens: Column | str = "tokens") -> Column:
    """The CRC-32 of token ids as little-endian unsigned 32-bit integers."""

    def crc(lists: pa.Array) -> pa.Array:
        ends, ids = lists.offsets.to_numpy(), lists.values.to_numpy().astype("<u4")
        return pa.array([zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())

    return F.arrow_udf(crc, "long")(tokens)


def run_token_files(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Writes all ``documents`` as token files and returns where each one's ids lie, read from the files.

    ``tokenizer`` is by default the byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names.
    """
    path = f"{run_folder(spark, 'token_files')}/tokens"
    write_token_files(table(spark, root, "documents"), path, tokenizer or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    return with_starts(read_token_files(spark, path), ids_crc32().alias("ids_crc32"))
