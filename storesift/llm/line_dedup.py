"""Remove near-duplicate lines using an exact set-similarity join.

Lines with identical word sets are deduplicated first. The rest are indexed by the rare words in
their prefixes, and `prefix_filter` generates candidate pairs within each posting list.

One earlier match is enough to remove a line, so the join does not need every pair. The first pass
sends each posting list to a task once and, when a line has many candidates in a list, keeps only
the closest. This resolves clusters of near-duplicates in linear time and dissimilar lines without
a second shuffle. Only lists too long for one task are split by salting. The second pass searches
exhaustively for the few unresolved lines (candidates skipped, no match found), which makes the
result exact.

In a large corpus, even a rare word appears in many dissimilar lines. Similar lines also share a
second low-frequency word, so the second pass uses it to split the posting lists of hot tokens.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storesift.llm import prefix_filter
from storesift.llm.arrays import iter_text_chunks, rebatch_by_key
from storesift.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    pack_rows,
    unpack_rows,
)
from storesift.llm.prefix_filter import (
    CANDIDATE_SCHEMA,
    HOT_LIST_LENGTH,
    SET_KEY,
    WORDS_PER_EXTRA_HIT,
    PrefixFilter,
    min_token_for_count,
)
from storesift.llm.words import ALPHANUMERIC_WORD_PATTERN, tokenize
from storesift.operators.groups import first_per_key, semi_join
from storesift.operators.rows import get_task_count, with_columns_no_pushdown
from storesift.sources.scratch import (
    broadcast_if_small,
    stage,
    stage_and_aggregate,
    workspace,
)

MAX_LIST_LENGTH = 32 * HOT_LIST_LENGTH

# Target limit on unresolved lines entering the second pass, as a multiple of the hot list length.
_OPEN_LISTS = 4
# Word-pair indexing pays off once a list's unresolved lines exceed this many hot list lengths.
_PAIRING_COST = 16
_LINE_KEY = ["doc_id", "line_no"]
_OTHER_LINE_KEY = ["other_id", "other_line"]
_REMOVAL_KEY = [*DOCUMENT_KEY, "line_no"]


def remove_similar_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    max_list_length: int = MAX_LIST_LENGTH,
    frequency_buckets: int = prefix_filter.FREQUENCY_BUCKETS,
) -> DataFrame:
    """Remove lines whose word-set Jaccard similarity to an earlier line is at least `threshold`.

    Lines are split on line feeds. Words are runs of letters, digits and non-ASCII characters, with
    A to Z lowercased. Lines are ordered by `doc_id`, then line number, and a removed line can still
    match later ones. Each output row has the remaining `text`, the original `n_lines`, and the
    zero-based line numbers in `removed_lines`.

    Lines without words are always kept, null text stays null, and lines are never truncated. Rows
    with a null id are excluded from matching and keep their text. Duplicate rows each get the
    result a single copy would. Empty input produces empty output. Existing columns with the output
    names are overwritten. `max_list_length` and `frequency_buckets` affect only performance;
    increase `frequency_buckets` for larger vocabularies.
    """
    if not 0.1 <= threshold <= 1:
        raise ValueError("threshold must be between 0.1 and 1")
    filters = PrefixFilter(Fraction(threshold).limit_denominator(1000))
    texts = select_keyed_texts(docs).filter("doc_id IS NOT NULL")
    with workspace(docs.sparkSession) as work_dir:
        word_sets, exact_duplicates = _deduplicate_word_sets(
            texts, filters, frequency_buckets, work_dir
        )
        near_duplicates = _SimilarityJoin(
            texts, word_sets, filters, max_list_length, work_dir
        ).later_matches()
        removed_agg = F.sort_array(F.collect_set("line_no")).alias("removed")
        removals = stage(
            exact_duplicates.union(near_duplicates)
            .groupBy(*DOCUMENT_KEY)
            .agg(removed_agg)
        )

    rows = pack_rows(docs).join(removals, DOCUMENT_KEY, "left")
    rows = with_columns_no_pushdown(
        rows.withColumn("removed", F.coalesce("removed", F.array())),
        lines=F.split("row.text", "\n"),
    )
    remaining_line_nos = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "removed"
    )
    return unpack_rows(
        rows,
        text=F.array_join(
            F.transform(remaining_line_nos, lambda line_no: F.col("lines")[line_no]),
            "\n",
        ),
        n_lines=F.coalesce(F.array_size("lines"), F.lit(0)),
        removed_lines=F.col("removed"),
    )


def _deduplicate_word_sets(
    texts: DataFrame, filters: PrefixFilter, frequency_buckets: int, work_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the first line and sketch per word set, and the removal keys of later duplicates."""
    exploded_lines = F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    lines = texts.select(*DOCUMENT_KEY, exploded_lines)
    spark = texts.sparkSession
    frequency_sketch = spark.sparkContext.broadcast(
        prefix_filter.build_frequency_sketch(lines, frequency_buckets)
    )

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, "line", prefix_filter.CHUNK_BYTES):
            yield filters.sketch(chunk, frequency_sketch.value)

    set_key_ddl = ", ".join(f"{name} bigint" for name in SET_KEY)
    schema = (
        f"doc_id bigint, text_hash bigint, line_no int, {set_key_ddl},"
        " prefix array<bigint>, next_token bigint"
    )
    with workspace(spark) as temp_dir:
        sketches = stage(lines.mapInArrow(sketch_batches, schema), temp_dir)
        word_sets = first_per_key(
            sketches.drop("text_hash"), SET_KEY, _LINE_KEY, n=F.count("*")
        )
        word_sets = stage(word_sets, work_dir)
        first_occurrences = word_sets.filter("n > 1").select(
            *SET_KEY, F.struct(*_LINE_KEY).alias("first")
        )
        duplicates = sketches.join(first_occurrences, SET_KEY).filter(
            F.struct(*_LINE_KEY) > F.col("first")
        )
        return word_sets.drop("n", "word_sum"), stage(
            duplicates.select(*_REMOVAL_KEY), work_dir
        )


class _SimilarityJoin:
    """Two-pass similarity self-join over the posting lists of distinct word sets."""

    def __init__(
        self,
        texts: DataFrame,
        word_sets: DataFrame,
        filters: PrefixFilter,
        max_length: int,
        work_dir: str,
    ):
        self._texts = texts
        self._sets = word_sets
        self._filters = filters
        self._work = work_dir
        self._max_length = max_length
        self._parts = F.ceil(F.count("*") / max_length)
        self._crowd = min(max_length, HOT_LIST_LENGTH)
        self._long_lists = self._long_lists_of(word_sets)

    def later_matches(self) -> DataFrame:
        """Return the removal keys of word sets that are similar to an earlier set."""
        postings = _with_salt_counts(
            _build_prefix_postings(self._sets), self._long_lists
        )
        matches, unresolved, n_unresolved = self._first_pass(
            postings.withColumn("cut", F.col("parts") > 1)
        )
        # A near-duplicate cluster leaves one unresolved line per salt. Repeat while many remain.
        initial_unresolved = unresolved
        previous_count = math.inf
        while _OPEN_LISTS * self._crowd < n_unresolved < previous_count / 2:
            word_sets = stage(semi_join(self._sets, unresolved, _LINE_KEY), self._work)
            postings = _with_salt_counts(
                _build_prefix_postings(word_sets), self._long_lists_of(word_sets)
            )
            previous_count = n_unresolved
            new_matches, unresolved, n_unresolved = self._first_pass(
                postings.withColumn("cut", F.lit(True))
            )
            matches = matches.union(new_matches)
        if n_unresolved:
            probe_lines = (
                initial_unresolved
                if unresolved is initial_unresolved
                else initial_unresolved.join(unresolved, _LINE_KEY, "semi")
            )
            verified = self._verify(
                stage(self._all_candidates(probe_lines), self._work)
            )
            matches = matches.union(verified.filter("similar"))
        return matches.select(*_REMOVAL_KEY)

    def _first_pass(self, postings: DataFrame) -> tuple[DataFrame, DataFrame, int]:
        """Return the matched lines, the unresolved lines and the unresolved count.

        Unresolved lines include `places`, the prefix positions where candidates were skipped.
        """
        filters = self._filters

        def find_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(filters.few_candidates, rebatch_by_key(batches, "list_id"))

        hits = _partition_posting_lists(
            postings, _hash_salt("parts"), "cut"
        ).mapInArrow(find_candidates, CANDIDATE_SCHEMA)
        pairs = stage(
            _aggregate_pair_hits(hits).filter("enough OR partial"), self._work
        )
        closest = first_per_key(
            pairs.filter("partial"), _LINE_KEY, ["distance", *_OTHER_LINE_KEY]
        )
        candidates = pairs.filter("NOT partial").unionByName(closest)
        verified = self._verify(
            candidates.filter("doc_id != other_id OR line_no != other_line")
        )
        outcomes = pairs.filter("partial").unionByName(
            verified, allowMissingColumns=True
        )
        is_unresolved = F.bool_or("partial") & ~F.bool_and("similar").eqNullSafe(True)
        positions = F.array_distinct(F.flatten(F.collect_list("places"))).alias(
            "places"
        )
        unresolved = (
            outcomes.groupBy(*_LINE_KEY)
            .agg(is_unresolved.alias("is_open"), positions)
            .filter("is_open")
        )
        return verified.filter("similar"), *stage_and_aggregate(
            unresolved, F.count("*"), self._work
        )

    def _all_candidates(self, probe_lines: DataFrame) -> DataFrame:
        """Pair each unresolved line with all the candidates skipped in the first pass."""
        filters = self._filters

        def find_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for postings in rebatch_by_key(batches, "list_id"):
                yield from filters.all_candidates(postings)

        # Only long lines, which need a full hit count, must probe already searched lists again.
        needs_probe = F.array_contains("places", F.col("place")) | (
            F.col("size") >= WORDS_PER_EXTRA_HIT
        )
        unresolved_sets = self._sets.join(
            broadcast_if_small(probe_lines.drop("is_open")), _LINE_KEY
        )
        probes = (
            _build_prefix_postings(unresolved_sets).filter(needs_probe).drop("places")
        )
        probes = stage(_with_salt_counts(probes, self._long_lists), self._work)

        # Shorter lines may share only one word with a match; longer ones have too many word pairs.
        is_pairable = F.col("size").between(
            1 // filters.threshold + 1, WORDS_PER_EXTRA_HIT - 1
        )
        hot_tokens = (
            probes.filter(is_pairable).groupBy("token").agg(F.count("*").alias("open"))
        )
        hot_tokens = broadcast_if_small(
            hot_tokens.filter(F.col("open") > _PAIRING_COST * self._crowd)
        )
        if hot_tokens.isEmpty():
            tiles = self._tiles(probes, _build_prefix_postings(self._sets))
        else:
            single_word_probes = probes.join(hot_tokens, "token", "left").filter(
                ~is_pairable | F.isnull("open")
            )
            word_pair_probes = (
                _build_word_pair_postings(
                    unresolved_sets.filter(is_pairable), hot_tokens
                )
                .filter(needs_probe)
                .drop("places")
            )
            tiles = self._tiles(
                single_word_probes.drop("open"), _build_prefix_postings(self._sets)
            )
            tiles = tiles.unionByName(self._pair_tiles(word_pair_probes, hot_tokens))
        posting_lists = _partition_posting_lists(
            tiles, F.xxhash64("part", "asking_part"), "asks"
        )
        return _aggregate_pair_hits(
            posting_lists.mapInArrow(find_candidates, CANDIDATE_SCHEMA)
        ).filter("enough")

    def _pair_tiles(self, probes: DataFrame, hot_tokens: DataFrame) -> DataFrame:
        """Apply `_tiles` to probes keyed by a hot token and a second word."""
        candidate_sets = self._sets.filter(
            F.col("size") <= WORDS_PER_EXTRA_HIT // self._filters.threshold
        )
        postings = stage(
            semi_join(
                _build_word_pair_postings(candidate_sets, hot_tokens), probes, ["token"]
            ),
            self._work,
        )
        return self._tiles(
            _with_salt_counts(probes, self._cut_lists(postings)), postings
        )

    def _tiles(self, probes: DataFrame, postings: DataFrame) -> DataFrame:
        """Salt and replicate each token's probes and postings into bounded cross-join tiles."""
        numerator, denominator = self._filters.threshold.as_integer_ratio()
        probe_stats = probes.groupBy("token", "parts").agg(
            self._parts.alias("asking_parts"),
            F.floor(F.min("size") * numerator / denominator).alias("least_size"),
            F.ceil(F.max("size") * denominator / numerator).alias("greatest_size"),
        )
        probe_stats = broadcast_if_small(probe_stats)
        probe_side = (
            probes.join(probe_stats, ["token", "parts"])
            .withColumns(
                {"asks": F.lit(True), "asking_part": _hash_salt("asking_parts")}
            )
            .withColumn("part", _explode_salts("parts"))
        )
        index_side = (
            postings.join(probe_stats, "token")
            .filter("size BETWEEN least_size AND greatest_size")
            .withColumns({"asks": F.lit(False), "part": _hash_salt("parts")})
            .withColumn("asking_part", _explode_salts("asking_parts"))
        )
        return probe_side.unionByName(index_side)

    def _long_lists_of(self, word_sets: DataFrame) -> DataFrame:
        is_frequent = F.col("token") >= int(min_token_for_count(self._max_length))
        return self._cut_lists(_build_prefix_postings(word_sets).filter(is_frequent))

    def _cut_lists(self, postings: DataFrame) -> DataFrame:
        """Return each `token` whose posting list needs salting, with its salt count in `parts`."""
        salt_counts = postings.groupBy("token").agg(self._parts.alias("parts"))
        return broadcast_if_small(salt_counts.filter("parts > 1"))

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Compare unhashed words and flag each later line as `similar` if any of its pairs match."""
        line_keys = pairs.select(*_LINE_KEY).union(pairs.select(*_OTHER_LINE_KEY))
        line_nos_by_doc = line_keys.groupBy("doc_id").agg(
            F.collect_set("line_no").alias("numbers")
        )
        split_docs = with_columns_no_pushdown(
            self._texts.join(broadcast_if_small(line_nos_by_doc), "doc_id"),
            lines=F.split("text", "\n"),
        )

        def to_line_struct(line_no: Column) -> Column:
            return F.struct(
                line_no.alias("line_no"), F.get("lines", line_no).alias("line")
            )

        lines = split_docs.select(
            *DOCUMENT_KEY, F.inline(F.transform("numbers", to_line_struct))
        )
        word_set = F.array_distinct(tokenize("line", ALPHANUMERIC_WORD_PATTERN)).alias(
            "words"
        )
        lines = lines.filter(
            F.col("line").rlike(ALPHANUMERIC_WORD_PATTERN)
        ).dropDuplicates(_REMOVAL_KEY)
        lines = stage(lines.select(*_REMOVAL_KEY, word_set), self._work)
        other_lines = lines.select(*_LINE_KEY, "words").toDF(
            *_OTHER_LINE_KEY, "other_words"
        )
        numerator, denominator = self._filters.threshold.as_integer_ratio()
        overlap = F.size(F.array_intersect("words", "other_words")).cast("bigint")
        total_size = F.size("words").cast("bigint") + F.size("other_words")
        is_similar = F.bool_or(
            overlap * (numerator + denominator) >= total_size * numerator
        ).alias("similar")
        pairs_with_words = pairs.join(other_lines, _OTHER_LINE_KEY).join(
            lines, _LINE_KEY
        )
        return stage(
            pairs_with_words.groupBy(*_REMOVAL_KEY).agg(is_similar), self._work
        )


def _build_prefix_postings(word_sets: DataFrame) -> DataFrame:
    """Return one posting per set and prefix word, skipping words that occur once in the corpus."""
    postings = word_sets.select("*", F.posexplode("prefix").alias("place", "token"))
    return postings.filter(F.col("token") >= int(min_token_for_count(2))).drop(
        "prefix", "next_token"
    )


def _build_word_pair_postings(word_sets: DataFrame, hot_tokens: DataFrame) -> DataFrame:
    """Expand hot-token postings to one row per subsequent word, hashing both words into `token`.

    The second word shared by similar sets is at most one position past the end of their prefixes.
    """
    postings = _build_prefix_postings(
        word_sets.withColumn("early", F.array_append("prefix", F.col("next_token")))
    )
    return (
        postings.join(hot_tokens, "token", "semi")
        .withColumn(
            "second", F.explode(F.slice("early", F.col("place") + 2, F.size("early")))
        )
        .filter(F.col("second") >= int(min_token_for_count(2)))
        .withColumn("token", F.xxhash64("token", "second"))
        .drop("early", "second")
    )


def _aggregate_pair_hits(hits: DataFrame) -> DataFrame:
    """Aggregate hits per line pair, flagging pairs that share `enough` lists to be similar."""
    return hits.groupBy(*_LINE_KEY, *_OTHER_LINE_KEY).agg(
        (F.count("*") >= F.min("needed_hits")).alias("enough"),
        F.bool_or("partial").alias("partial"),
        F.collect_set(F.when(F.col("partial"), F.col("place"))).alias("places"),
        F.min("distance").alias("distance"),
    )


def _with_salt_counts(postings: DataFrame, salt_counts: DataFrame) -> DataFrame:
    return postings.join(salt_counts, "token", "left").fillna({"parts": 1})


def _partition_posting_lists(
    postings: DataFrame, salt: Column, flag_col: str
) -> DataFrame:
    list_id = F.col("token").bitwiseXOR(salt).alias("list_id")
    keyed_postings = postings.select(
        list_id, *_LINE_KEY, "size", "place", flag_col, "parity_low", "parity_high"
    )
    return keyed_postings.repartition(
        get_task_count(postings), "list_id"
    ).sortWithinPartitions("list_id")


def _hash_salt(salt_count_col: str) -> Column:
    return F.pmod(F.xxhash64(*_LINE_KEY), salt_count_col)


def _explode_salts(salt_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(salt_count_col) - 1))
