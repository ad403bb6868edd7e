"""SentencePiece encoding and decoding of documents.

A corpus has far fewer distinct words than word occurrences, so only distinct words are segmented. Each batch of
documents is stored as a dictionary-encoded block: a vocabulary, and the text as indices into it. One shuffle groups the
vocabularies by word for segmentation, and a second regroups the results by block. The blocks themselves are bucketed
and never shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    transform,
    unhex,
    when,
)
from pyspark.sql.types import ArrayType, IntegerType, StructType

from billsieve.llm.frames import pack_columns, unpack_columns
from billsieve.llm.lattice import segment_words
from billsieve.llm.piece_model import SPACE_MARK, UNKNOWN_SURFACE, PieceModel
from billsieve.llm.word_cuts import WordSplitter
from billsieve.operators.parallelism import shuffle_partitions
from billsieve.session import new_folder

_BLOCK_SCHEMA = "lengths array<int>, codes binary, words array<string>"
_DOCS_PER_BATCH = 500
# Words are salted by "lane", a group of about this many blocks, and segmented once per lane. This bounds the list of
# block ids collected for each word.
_BLOCKS_PER_LANE = 4_096
# Use extra tasks because a word's lattice edges take far more memory than the word itself.
_LATTICE_TASKS_PER_PARTITION = 4
_MAX_BUCKETS = 100_000


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Replace ``text`` with ``token_ids``, without BOS or EOS tokens.

    Text is split into words only at piece boundaries, so the ids match the SentencePiece library regardless of the
    length of the text or of a run without spaces. As in the library, U+2581 is treated as a space.

    Each input row produces one output row whatever its other columns hold, so duplicates are preserved and empty input
    returns no rows. Null or empty text has no ids. Ties between paths go to the one whose later pieces are longer.
    """
    text = replace(make_valid_utf8("text"), lit(SPACE_MARK), lit(" "))
    prefixed_text = (
        when(col("text") != "", concat(lit(" "), text)).otherwise("").cast("binary")
    )
    passthrough = col("row").withField("token_ids", lit(0)).dropFields("text")
    packed = pack_columns(docs, text=prefixed_text).withColumn("row", passthrough)
    schema = StructType.fromDDL(_BLOCK_SCHEMA).add(
        "rows", ArrayType(packed.schema["row"].dataType)
    )
    blocks = packed.mapInArrow(partial(_to_blocks, WordSplitter(model)), schema)
    blocks = _materialize_bucketed(
        blocks.withColumn("block", monotonically_increasing_id()), "block"
    )

    salt = pmod(F.hash("block"), lit(blocks.count() // _BLOCKS_PER_LANE + 1)).alias(
        "lane"
    )
    words = blocks.select("block", salt, explode("words").alias("word"))
    words = words.repartition(
        _LATTICE_TASKS_PER_PARTITION * shuffle_partitions(docs.sparkSession),
        "word",
        "lane",
    )
    words = words.groupBy("word", "lane").agg(collect_list("block").alias("blocks"))
    pieces = segment_words(words, model, carried="blocks").select(
        explode("blocks").alias("block"), "ids"
    )

    out_schema = (
        StructType()
        .add("row", blocks.schema["rows"].dataType.elementType)
        .add("ids", ArrayType(IntegerType()))
    )
    cogrouped = blocks.groupBy("block").cogroup(pieces.groupBy("block"))
    encoded = cogrouped.applyInArrow(
        partial(_from_block, pa.array(model.surfaces)), out_schema
    )
    return unpack_columns(encoded, token_ids=col("ids"))


def decode(token_ids: Column, model: PieceModel) -> Column:
    """Decode an array of token ids to text, stripping the leading space added by encoding.

    A null array decodes to null and an empty array to an empty string. Control ids are dropped, null and unknown ids
    become U+2047 surrounded by spaces, and invalid UTF-8 bytes become U+FFFD.
    """
    surfaces = split(lit(",".join(surface.hex() for surface in model.surfaces)), ",")
    hex_text = array_join(
        transform(token_ids, lambda token: get(surfaces, token)),
        "",
        UNKNOWN_SURFACE.encode().hex(),
    )
    return regexp_replace(make_valid_utf8(unhex(hex_text).cast("string")), r"\A ", "")


def encode_and_verify(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Run :func:`encode` and add ``n_tokens``, ``text_sha256`` and ``round_trip``, true if decoding restores the text.

    Null text is treated as an empty string.
    """
    encoded = encode(
        docs.withColumn("text_sha256", sha2(coalesce("text", lit("")), 256)), model
    )
    round_trip = sha2(decode(col("token_ids"), model), 256) == col("text_sha256")
    return encoded.withColumns(
        {"n_tokens": size("token_ids").cast("bigint"), "round_trip": round_trip}
    )


def _materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Materialize ``df`` in the shared folder, bucketed by ``key`` so that grouping by it needs no shuffle.

    Spark reads bucketed tables only through its catalog. The catalog entry is dropped immediately; the files remain.
    """
    spark = df.sparkSession
    name = f"billsieve_{uuid.uuid4().hex}"
    writer = df.write.bucketBy(min(shuffle_partitions(spark), _MAX_BUCKETS), key)
    writer.saveAsTable(
        name, "parquet", path=new_folder(spark), compression="zstd", maxRecordsPerFile=4
    )
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


def _to_blocks(
    cutter: WordSplitter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        chunks = (
            batch["text"].slice(start, _DOCS_PER_BATCH)
            for start in range(0, len(batch), _DOCS_PER_BATCH)
        )
        words, lengths = zip(*map(cutter.cut, chunks))
        words = pa.chunked_array(words)
        # Give frequent words small codes and split the codes into byte planes so that they compress well.
        vocabulary = pa.Table.from_struct_array(words.value_counts())
        vocabulary = vocabulary.sort_by(
            [("counts", "descending"), ("values", "ascending")]
        )["values"].combine_chunks()
        codes = (
            pc.index_in(words, vocabulary)
            .to_numpy()
            .view(np.uint8)
            .reshape(-1, 4)
            .T.tobytes()
        )
        yield pa.record_batch(
            {
                "lengths": _to_single_list_array(pa.array(np.concatenate(lengths))),
                "codes": [pa.compress(codes, "zstd", asbytes=True)],
                "words": _to_single_list_array(vocabulary),
                "rows": _to_single_list_array(batch["row"]),
            }
        )


def _to_single_list_array(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _from_block(surfaces: pa.Array, block: pa.Table, pieces: pa.Table) -> pa.Table:
    """Return a block's documents, each with the concatenated token ids of its words.

    Each list of ids in ``pieces`` is decoded to find the vocabulary word it belongs to.
    """
    ids = pieces["ids"].combine_chunks()
    decoded_words = pc.binary_join(
        pa.ListArray.from_arrays(ids.offsets, surfaces.take(ids.values)), b""
    )
    ids = ids.take(
        pc.index_in(block["words"][0].values.cast(pa.binary()), decoded_words)
    )
    rows = block["rows"][0].values
    doc_offsets = _offsets(block["lengths"][0].values.to_numpy())
    byte_planes = pa.decompress(
        block["codes"][0].as_buffer(), 4 * int(doc_offsets[-1]), "zstd"
    )
    codes = (
        np.frombuffer(byte_planes, np.uint8)
        .reshape(4, -1)
        .T.copy()
        .view(np.int32)
        .ravel()
    )
    batches = []
    for start in range(0, len(rows), _DOCS_PER_BATCH):
        offsets = doc_offsets[start : start + _DOCS_PER_BATCH + 1]
        word_tokens = ids.take(codes[offsets[0] : offsets[-1]])
        doc_tokens = pa.ListArray.from_arrays(
            word_tokens.offsets.take(offsets - offsets[0]), word_tokens.values
        )
        batches.append(
            pa.record_batch(
                {"row": rows.slice(start, _DOCS_PER_BATCH), "ids": doc_tokens}
            )
        )
    return pa.Table.from_batches(batches)
