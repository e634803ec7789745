"""Document scoring with a neural language model trained on the corpus itself.

Tokens are lowercased, whitespace-delimited words, plus one end-of-text token per text. The
vocabulary is unbounded, so the network predicts classes: the most frequent tokens each have their
own class, and the rest are bucketed by word shape. Within a class, probability is distributed by
exact token counts with add-one smoothing, plus one pseudocount for all unseen tokens.

Every training token is counted and trained on. Each task trains a replica of the network on its
partition, and the replicas are averaged. Only the network and the counts of a bounded number of
frequent tokens are broadcast. The remaining token counts are looked up with a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storesift.llm import arrays
from storesift.llm.corpus import select_keyed_texts, text_or_empty
from storesift.llm.log_bilinear import LogBilinearModel, Trainer
from storesift.llm.task_sums import sum_over_partitions
from storesift.llm.words import SPACE, WHITESPACE_WORD_PATTERN, tokenize_batch
from storesift.operators.groups import join_lookup
from storesift.sources.scratch import stage

CHUNK_BYTES = 4 << 20
COUNTING_BYTES = 8 << 20
# Longer tokens are never broadcast, however frequent, so the broadcast is also bounded in bytes.
MAX_BROADCAST_TOKEN_BYTES = 48
# Hash buckets (of 16) per averaging round. The first is short, to average before replicas diverge.
AVERAGING_STEPS = (range(0, 2), range(2, 16))

_PARTIAL_SCORE_SCHEMA = "doc_id bigint, n_tokens bigint, per_share double, log_counts double, rare array<binary>"


@dataclass(frozen=True)
class ModelConfig:
    """Model hyperparameters. None of them limits the data used for training or scoring.

    The top `predicted_words` tokens by frequency get their own output classes, the top
    `read_words` get their own input embeddings, and the rest are hashed into `shapes` buckets.
    Counts for at most `broadcast_words` tokens are broadcast to every task.
    """

    context: int = 3
    dimensions: int = 16
    predicted_words: int = 128
    read_words: int = 2048
    shapes: int = 128
    broadcast_words: int = 1 << 18
    seed: int = 0


class _Tokens(NamedTuple):
    """Dictionary-encoded tokens: `lengths` per text, and each token's `index` into `spellings`."""

    lengths: np.ndarray
    index: np.ndarray
    spellings: pa.Array


@dataclass(frozen=True)
class _Lexicon:
    """The most frequent tokens in descending order, and their `counts` with a trailing 0."""

    tokens: pa.Array
    counts: np.ndarray
    settings: ModelConfig

    def ranks(self, tokens: pa.Array, top_k: int) -> np.ndarray:
        """Return each token's frequency rank, or -1 if it is not in the `top_k`."""
        return pc.index_in(tokens, self.tokens[:top_k]).fill_null(-1).to_numpy()

    def symbols(self, tokens: pa.Array, ranks: np.ndarray, top_k: int) -> np.ndarray:
        """Map tokens to shape ids, giving the `top_k` tokens dedicated ids after the shape ids.

        A shape hashes the first two bytes and the character class of the last, which are strong
        signals of the language and of sentence boundaries.
        """
        data, offsets = arrays.to_byte_buffer(tokens)
        blocks = arrays.uint64_windows(data)
        lengths = np.diff(offsets).view(np.uint64)
        prefix = blocks[offsets[:-1]] & ((1 << 8 * np.minimum(lengths, 2)) - 1)
        suffix_class = (blocks[offsets[1:] - 1] & 0xFF < ord("A")) & (lengths > 0)
        shapes = (
            arrays.mix64(2 * prefix + suffix_class).view(np.int64)
            % self.settings.shapes
        )
        return np.where(
            (ranks >= 0) & (ranks < top_k), self.settings.shapes + ranks, shapes
        )

    def examples(
        self, tokens: _Tokens, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's context ids and target class, padding contexts at the text start."""
        settings = self.settings
        input_ids = self.symbols(tokens.spellings, ranks, settings.read_words).astype(
            np.int32
        )
        class_ids = self.symbols(
            tokens.spellings, ranks, settings.predicted_words
        ).astype(np.int32)
        input_ids, positions = input_ids[tokens.index], arrays.concat_ranges(
            0, tokens.lengths
        )
        context_ids = [
            np.where(
                positions >= lag,
                np.roll(input_ids, lag),
                settings.shapes + settings.read_words,
            )
            for lag in range(1, settings.context + 1)
        ]
        return np.column_stack(context_ids), class_ids[tokens.index]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `counts` holds each training `token` with its count `n`."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    lexicon: Broadcast
    class_shares: np.ndarray
    network: LogBilinearModel
    weights: np.ndarray


def train(docs_df: DataFrame, settings: ModelConfig | None = None) -> LanguageModel:
    """Train a model on every token in the `text` column, treating null as empty.

    Duplicate rows count each time, and other columns are ignored. Empty input gives an empty
    vocabulary and a uniform distribution over shapes. Counts are exact, but the network's weights
    depend slightly on how the rows are partitioned.
    """
    settings = settings or ModelConfig()
    texts_df = docs_df.select(text_or_empty().alias("text"))
    partial_counts_df = texts_df.mapInArrow(_count_tokens, "token binary, n bigint")
    counts_df = stage(partial_counts_df.groupBy("token").agg(F.sum("n").alias("n")))
    lexicon = docs_df.sparkSession.sparkContext.broadcast(
        _build_lexicon(counts_df, settings)
    )
    total_counts, distinct_counts = _compute_class_sizes(counts_df, lexicon)
    smoothed = (
        total_counts
        + distinct_counts
        + (np.arange(len(total_counts)) < settings.shapes)
    )

    num_symbols = settings.shapes + settings.read_words + 1
    network = LogBilinearModel(
        num_symbols, smoothed / smoothed.sum(), settings.context, settings.dimensions
    )
    weights = network.initial_weights(settings.seed)
    for buckets in AVERAGING_STEPS:
        subset_df = texts_df.filter(
            F.pmod(F.xxhash64("text"), F.lit(16)).isin(*buckets)
        )
        weights = _train_and_average(subset_df, lexicon, network, weights)
    corpus_stats = int(total_counts.sum()), int(distinct_counts.sum())
    return LanguageModel(counts_df, *corpus_stats, lexicon, smoothed, network, weights)


def score(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Score documents, returning one row per input row with its `doc_id` and these columns:

      n_tokens, n_known  token count, including end-of-text, and the number seen in training
      unigram_score      log10 unigram probability of the text, with add-one smoothing
      score, perplexity  log10 probability under the model, and per-token perplexity

    Null text is treated as empty and so has one token. Texts are never truncated. Ids may be
    null or duplicated, other columns are ignored, and empty input gives empty output.
    """
    lexicon = model.lexicon
    network = model.network
    weights = model.weights
    log_class_counts = np.log(model.class_shares)

    def score_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_text_chunks(batches, "text", CHUNK_BYTES):
            tokens = _tokenise(chunk["text"])
            ranks = lexicon.value.ranks(tokens.spellings, len(lexicon.value.tokens))
            contexts, classes = lexicon.value.examples(tokens, ranks)
            log_unit_probs = (
                network.log_probabilities(weights, contexts, classes)
                - log_class_counts[classes]
            )
            log_counts = np.log10(lexicon.value.counts[ranks] + 1)[tokens.index]
            is_rare = (ranks < 0)[tokens.index]
            starts = arrays.lengths_to_offsets(tokens.lengths)[:-1]
            rare_tokens = tokens.spellings.take(tokens.index[is_rare])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": tokens.lengths,
                    "per_share": np.add.reduceat(log_unit_probs, starts) / np.log(10),
                    "log_counts": np.add.reduceat(log_counts, starts),
                    "rare": arrays.lists(
                        rare_tokens, np.add.reduceat(is_rare, starts, dtype=int)
                    ),
                }
            )

    partial_df = (
        select_keyed_texts(docs_df)
        .select("doc_id", "text")
        .mapInArrow(score_classes, _PARTIAL_SCORE_SCHEMA)
    )
    partial_df = stage(partial_df.withColumn("row_id", F.monotonically_increasing_id()))
    rare_tokens_df = partial_df.select("row_id", F.explode("rare").alias("token"))
    rare_counts_df = (
        join_lookup(rare_tokens_df, model.counts, ["token"], "inner")
        .groupBy("row_id")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"),
        )
    )
    n_tokens = F.col("n_tokens")
    log_counts = F.col("log_counts") + F.zeroifnull("rare_logs")
    smoothed_total = model.train_tokens + model.distinct_tokens + 1
    scored_df = partial_df.join(rare_counts_df, "row_id", "left").select(
        "doc_id",
        n_tokens,
        (n_tokens - F.size("rare") + F.zeroifnull("rare_known")).alias("n_known"),
        (log_counts - n_tokens * F.log10(F.lit(smoothed_total))).alias("unigram_score"),
        (log_counts + F.col("per_share")).alias("score"),
    )
    return scored_df.withColumn("perplexity", F.pow(10, -F.col("score") / n_tokens))


def _split_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all tokens and the count per text. The end-of-text token is empty, unlike any word."""
    words = tokenize_batch(texts, WHITESPACE_WORD_PATTERN)
    offsets = arrays.lengths_to_offsets(
        np.insert(words.lengths, words.word_offsets[1:], 0)
    )
    return (
        arrays.from_byte_buffer(words.data[words.data != SPACE], offsets),
        words.counts + 1,
    )


def _tokenise(texts: pa.Array) -> _Tokens:
    tokens, lengths = _split_tokens(texts)
    encoded = tokens.dictionary_encode()
    return _Tokens(lengths, encoded.indices.to_numpy(), encoded.dictionary)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_text_chunks(batches, "text", COUNTING_BYTES):
        token_counts = _split_tokens(chunk["text"])[0].value_counts()
        yield pa.record_batch(token_counts.flatten(), names=["token", "n"])


def _build_lexicon(counts_df: DataFrame, settings: ModelConfig) -> _Lexicon:
    """Keep tokens above the lowest count threshold that fits the limit, avoiding a global sort."""
    counts_df = counts_df.filter(F.octet_length("token") <= MAX_BROADCAST_TOKEN_BYTES)
    count_bin = F.floor(8 * F.log2("n")).alias("level")
    # Collects at most 512 rows, because counts are below 2 ** 64.
    histogram = sorted(counts_df.groupBy(count_bin).count().collect(), reverse=True)
    cumulative = np.cumsum([row["count"] for row in histogram])
    excluded = histogram[
        np.searchsorted(cumulative, settings.broadcast_words, "right") :
    ]
    frequent = counts_df.filter(
        count_bin > (excluded[0]["level"] if excluded else -1)
    ).toArrow()
    frequent = frequent.sort_by([("n", "descending"), ("token", "ascending")])
    tokens = frequent["token"].cast(pa.binary()).combine_chunks()
    return _Lexicon(tokens, np.append(frequent["n"].to_numpy(), 0), settings)


def _compute_class_sizes(counts_df: DataFrame, lexicon: Broadcast) -> np.ndarray:
    """Return the total and distinct token counts for each class."""
    top_k = min(lexicon.value.settings.predicted_words, len(lexicon.value.tokens))
    num_classes = lexicon.value.settings.shapes + top_k

    def count_by_class(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sizes = np.zeros((2, num_classes))
        for batch in batches:
            ranks = lexicon.value.ranks(batch["token"], top_k)
            class_ids = lexicon.value.symbols(batch["token"], ranks, top_k)
            sizes[0] += np.bincount(class_ids, batch["n"].to_numpy(), num_classes)
            sizes[1] += np.bincount(class_ids, None, num_classes)
        return sizes.ravel()

    return sum_over_partitions(counts_df, count_by_class, 2 * num_classes).reshape(
        2, num_classes
    )


def _train_and_average(
    texts_df: DataFrame,
    lexicon: Broadcast,
    network: LogBilinearModel,
    weights: np.ndarray,
) -> np.ndarray:
    """Train one replica per partition and average the replicas, weighted by token count."""
    settings = lexicon.value.settings
    top_k = max(settings.read_words, settings.predicted_words)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        trainer = Trainer(network, weights, settings.seed)
        for chunk in arrays.iter_text_chunks(batches, "text", CHUNK_BYTES // 4):
            tokens = _tokenise(chunk["text"])
            ranks = lexicon.value.ranks(tokens.spellings, top_k)
            trainer.learn(*lexicon.value.examples(tokens, ranks))
        return np.append(trainer.weights, 1.0) * trainer.examples

    weighted_sum = sum_over_partitions(texts_df, train_partition, len(weights) + 1)
    return (
        (weighted_sum[:-1] / weighted_sum[-1]).astype(np.float32)
        if weighted_sum[-1]
        else weights
    )
