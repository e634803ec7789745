"""Shuffle-free SentencePiece encoding and decoding with subword regularisation.

Training on several segmentations of the same words makes a model more robust. Sampling is seeded
by the row key, so token ids are deterministic across task retries, repartitioning and reruns.
Texts are not normalised, which keeps decoding lossless.
"""

import os
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storesift.llm.arrays import slice_by_size, slice_texts_by_bytes
from storesift.llm.corpus import pack_rows, unpack_rows
from storesift.llm.piece_lattice import SegmentationSampler, Vocabulary
from storesift.operators.rows import with_columns_no_pushdown

DEFAULT_MODEL = "piece_bpe_32k.model"
CHUNK_BYTES = 2 << 20
CHUNK_TOKENS = 1 << 20


def load_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Load a model file, defaulting to `DEFAULT_MODEL` in the $TOKENIZER_DIR directory.

    Only the driver needs the file. Its size depends on the model, not on the data.
    """
    path = (
        Path(model_path)
        if model_path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    return Vocabulary.of(path.read_bytes())


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    alpha: float = 0.3,
    seed: int = 0,
    key_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenise each text, adding sampled `token_ids`, `n_tokens` and a `lossless` round-trip flag.

    An `alpha` of 0 samples segmentations uniformly, and larger values favour the most likely ones.
    Change `seed`, for example per epoch, to get a different sample. Rows with the same text and
    `key_cols` values, including nulls, get the same ids. Null and empty texts have no tokens, and
    texts are never truncated. Empty input produces empty output. Existing columns with the output
    names are overwritten.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("token_ids array<int>, lossless boolean")
    def encode_udf(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        sampler = SegmentationSampler(broadcast_vocab.value, alpha)
        for texts, seeds in batches:
            for chunk in slice_texts_by_bytes(texts, CHUNK_BYTES):
                ids = sampler.sample(
                    texts[chunk], seeds[chunk].to_numpy().view(np.uint64)
                )
                lossless = pc.equal(
                    broadcast_vocab.value.spell(ids), texts[chunk].cast(pa.binary())
                )
                yield pa.StructArray.from_arrays(
                    [ids, lossless], ["token_ids", "lossless"]
                )

    row = F.col("row")
    row_seed = F.xxhash64(F.lit(seed), *(row[name] for name in key_cols))
    rows = with_columns_no_pushdown(
        pack_rows(docs),
        sampled=encode_udf(F.coalesce(row["text"], F.lit("")), row_seed),
    )
    return unpack_rows(
        rows,
        token_ids=F.col("sampled.token_ids"),
        n_tokens=F.size("sampled.token_ids").cast("bigint"),
        lossless=F.col("sampled.lossless"),
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `token_ids` into the `text` column.

    A null or empty list decodes to an empty string. Special, null and unknown ids are skipped, and
    invalid UTF-8 bytes are replaced with U+FFFD.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for chunk in slice_by_size(
                ids.value_lengths().fill_null(0).to_numpy(), CHUNK_TOKENS
            ):
                yield broadcast_vocab.value.spell(ids[chunk])

    return df.withColumn(
        "text", F.make_valid_utf8(decode_udf("token_ids").cast("string"))
    )
