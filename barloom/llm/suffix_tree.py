"""Language-model scoring with a word-level probabilistic suffix tree (Ron, Singer and Tishby 1996).

The root is the smoothed unigram distribution of the training corpus. A context becomes a node if its next-word
distribution diverges from that of its suffix. Each token is scored by the longest suffix of its history that is a node.

The tree grows with the corpus, so it is counted, tested and stored in DataFrames. A token's probability is its root
probability times one factor for each node in its history and one for each of those nodes that lists the token. The
factors can therefore be looked up independently: those of the most frequent sequences are shipped to the tasks, and
the rest are joined. Words and sequences are identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextvars import copy_context
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    lit,
    log,
    monotonically_increasing_id,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.llm.batches import (
    lengths_to_offsets,
    hash_words,
    release_memory,
    find_run_starts,
    mix64,
    slices,
    align_to_schema,
)
from barloom.llm.corpus import small_footprint, get_column_type
from barloom.llm.exchange import Exchange, get_bucket_count
from barloom.storage import LARGE_ROW_PARQUET_OPTIONS, materialize, scratch_scope

# Additive smoothing at the root, applied to every word and to one extra outcome for all out-of-vocabulary words.
PSEUDO_COUNT = 0.1
_END_TOKEN = 0
_NONE = -1
_TEXT_BYTES = 1 << 20
_SLICES_PER_AGGREGATION = 6
_BATCHES_PER_PACK = 50
_BUCKETS_PER_TASK = 4
# Rough estimates used only to size the buckets: bytes per word, and requests plus entries per rare key.
_BYTES_PER_WORD = 5
_ENTRIES_PER_RARE_KEY = 4
_HELD_COUNTS = 1_000_000
_SIEVE_SLOTS = 1 << 22
_KEYS_PER_SLOT = 4
_BLOOM_SHIFTS = (40, 46, 52)
_LOOKUP_COLUMNS = ("n_known", "base_score", "score")
_RESPONSE_DTYPES = {
    "to_row": "<i8",
    "known_words": "<i8",
    "base_gain": "<f8",
    "whole_gain": "<f8",
}
_GAINS_SCHEMA = "n_known long, base_score double, score double"


@dataclass(frozen=True)
class Level:
    """The sequences of one length that are frequent enough to be shipped to the tasks for map-side lookup.

    keys: the sequence hashes.
    counts: the occurrence count of each sequence.
    factors: for a single word, its root probability. For a longer sequence, the probability of its last word
        divided by the backoff probability that would apply if its context did not list that word.
    escapes: the backoff weight of each sequence in the previous level when used as a context. It scales the
        suffix's probabilities for words the context does not list, and is exactly 1 if the context is not a node.
    """

    keys: pd.Index
    counts: np.ndarray
    factors: np.ndarray
    escapes: np.ndarray | None = None


@dataclass(frozen=True)
class BloomFilter:
    """A size-bounded Bloom filter. There are no false negatives; false positives add work but do not affect results."""

    slots: np.ndarray

    @classmethod
    def of(cls, df: DataFrame) -> BloomFilter:
        """Build a Bloom filter from a DataFrame's ``key`` column."""
        slots = np.zeros(
            min(1 << (df.count() // _KEYS_PER_SLOT).bit_length(), _SIEVE_SLOTS),
            np.int64,
        )
        bits = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in _BLOOM_SHIFTS
        )
        key_masks = df.selectExpr(f"key & {len(slots) - 1} AS slot", f"{bits} AS bits")
        slot_masks = (
            key_masks.groupBy("slot").agg(bit_or("bits").alias("bits")).toArrow()
        )
        slots[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
        return cls(slots)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the filter."""
        bits = reduce(
            np.bitwise_or, (1 << (keys >> shift & 63) for shift in _BLOOM_SHIFTS)
        )
        return self.slots[keys & (len(self.slots) - 1)] & bits == bits


@dataclass(frozen=True)
class SuffixTree:
    """A fitted tree: in-memory levels of frequent sequences, starting with unigrams, and DataFrames of the rare ones.

    The DataFrames are ``rare_words`` (word, n) and ``rare_sequences`` (key, gain), where gain is the log10 of the
    factors contributed by one occurrence. ``sieve`` is a Bloom filter over the keys of both. ``longest`` is the
    maximum sequence length in words.
    """

    levels: tuple[Level, ...]
    rare_words: DataFrame
    rare_sequences: DataFrame
    sieve: BloomFilter
    longest: int
    train_tokens: int
    unseen_probability: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Score the full text of every document (doc_id, text).

        Returns one row per input row: doc_id, n_tokens, n_known (tokens seen in training), base_score (the log10
        probability of the tokens under the root distribution) and score (the same under the full tree).

        A null or empty text consists of only the end token. Each row is scored independently, regardless of its id
        and length. Other columns are ignored, and empty input produces empty output.
        """
        levels = self.levels
        bloom_filter = self.sieve
        max_length = self.longest
        unseen_prob = self.unseen_probability
        n_buckets = get_bucket_count(
            _ENTRIES_PER_RARE_KEY
            * (self.rare_words.count() + self.rare_sequences.count())
        )
        requests = Exchange(
            {"wanted": "<i8", "asker": "<i8"}, itemgetter("wanted"), n_buckets
        )
        # Responses are matched to rows by row_id. Sorting keeps the ids deterministic across task retries.
        rows = docs.selectExpr("doc_id", "string(text) AS text").sortWithinPartitions(
            "doc_id", "text"
        )
        rows = rows.withColumn("row_id", monotonically_increasing_id())
        partial_sums_ddl = f"doc_id {get_column_type(rows, 'doc_id')}, row_id long, n_tokens long, {_GAINS_SCHEMA}"
        schema = StructType.fromDDL(f"{partial_sums_ddl}, {requests.schema}")
        arrow_schema = to_arrow_schema(schema)

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            root_log_probs = np.log10(np.append(levels[0].factors, unseen_prob))
            gains = _compute_gains(levels)
            for batch in slices(batches, "text", _TEXT_BYTES):
                tokens, lengths = _tokenize(batch["text"])
                word_indices = levels[0].keys.get_indexer(tokens)
                token_gains = np.zeros(len(tokens))
                keys, is_rare = (
                    np.zeros((len(tokens), max_length), dtype)
                    for dtype in (np.int64, bool)
                )
                ends, sequences = np.arange(len(tokens)), tokens
                for depth in range(max_length):
                    if depth:
                        ends, contexts, suffixes = _extend_sequences(
                            tokens, ends, sequences
                        )
                        sequences = _key(contexts, suffixes)
                    needs_lookup = bloom_filter.passes(sequences)
                    if depth < len(levels):
                        indices = (
                            levels[depth].keys.get_indexer(sequences)
                            if depth
                            else word_indices
                        )
                        token_gains[ends] += gains[depth][indices]
                        needs_lookup &= indices == _NONE
                    keys[ends, depth], is_rare[ends, depth] = sequences, needs_lookup
                starts = lengths_to_offsets(lengths)[:-1]
                sums = {
                    "doc_id": batch["doc_id"],
                    "row_id": batch["row_id"],
                    "bucket": (batch["row_id"].to_numpy() % n_buckets).astype(np.int32),
                    "n_tokens": lengths,
                    "n_known": np.add.reduceat(
                        word_indices != _NONE, starts, dtype=np.int64
                    ),
                    "base_score": np.add.reduceat(root_log_probs[word_indices], starts),
                    "score": np.add.reduceat(
                        root_log_probs[word_indices] + token_gains, starts
                    ),
                }
                yield align_to_schema(pa.record_batch(sums), arrow_schema)
                n_rare = np.add.reduceat(
                    is_rare.ravel(), starts * max_length, dtype=int
                )
                row_ids = batch["row_id"].to_numpy().repeat(n_rare)
                yield align_to_schema(
                    requests.pack({"wanted": keys[is_rare], "asker": row_ids}),
                    arrow_schema,
                )

        materialize_in_caller_scope = partial(copy_context().run, materialize)
        with small_footprint(docs.sparkSession), scratch_scope():
            partial_sums = self._answered(
                rows.mapInArrow(score_partition, schema), requests
            )
            totals = (
                F.sum(name).alias(name) for name in ("n_tokens", *_LOOKUP_COLUMNS)
            )
            return materialize_in_caller_scope(
                partial_sums.groupBy("row_id")
                .agg(F.max("doc_id").alias("doc_id"), *totals)
                .drop("row_id")
            )

    def _answered(self, scored: DataFrame, requests: Exchange) -> DataFrame:
        """Resolve lookup requests into score contributions per ``row_id``, passing the map-side sums through."""
        entries = Exchange(
            {"key": "<i8", "gain": "<f8", "is_word": "?"},
            itemgetter("key"),
            requests.n_buckets,
        )
        responses = Exchange(_RESPONSE_DTYPES, itemgetter("to_row"), requests.n_buckets)
        schema = StructType(
            [
                *scored.drop("bucket", *requests.columns).schema,
                *StructType.fromDDL(responses.schema),
            ]
        )
        arrow_schema = to_arrow_schema(schema)

        def pack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in map(
                pa.Table.from_batches, batched(batches, _BATCHES_PER_PACK)
            ):
                yield entries.pack(
                    {name: chunk[name].to_numpy() for name in entries.columns}
                )

        def flush_matches(matches: list[pa.Table]) -> pa.RecordBatch:
            sums = _totals(pa.concat_tables(matches), ["row_id"])
            matches.clear()
            release_memory()
            return align_to_schema(
                responses.pack(
                    dict(zip(_RESPONSE_DTYPES, map(np.asarray, sums.columns)))
                ),
                arrow_schema,
            )

        def join_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            join, matches = _BucketJoin(entries, requests), []
            for batch in slices(batches, "wanted"):
                yield align_to_schema(
                    batch.filter(batch["row_id"].is_valid()), arrow_schema
                )
                matches += join.gains(batch)
                if sum(map(len, matches)) > _HELD_COUNTS:
                    yield flush_matches(matches)
            if matches:
                yield flush_matches(matches)

        def aggregate_responses(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "to_row"):
                partial_sums = pa.table(
                    [*responses.unpack(batch).values()], ["row_id", *_LOOKUP_COLUMNS]
                )
                yield from _totals(partial_sums, ["row_id"]).to_batches()

        # The map side treats every rare word as unseen. Its true count scales both probabilities by the same factor.
        rare = self.rare_words.selectExpr(
            "word AS key", f"log10(1 + n / {PSEUDO_COUNT}D) AS gain", "true AS is_word"
        )
        rare = rare.union(
            self.rare_sequences.selectExpr("key", "gain", "false")
        ).mapInArrow(pack_entries, entries.schema)
        join_input = entries.in_final_buckets(rare).unionByName(
            requests.in_final_buckets(scored), allowMissingColumns=True
        )
        n_partitions = max(
            scored.sparkSession.sparkContext.defaultParallelism,
            requests.n_buckets // _BUCKETS_PER_TASK,
        )
        join_input = join_input.repartition(
            n_partitions, "bucket"
        ).sortWithinPartitions("bucket", isnull("key"))
        joined = materialize(
            join_input.mapInArrow(join_partition, schema), **LARGE_ROW_PARQUET_OPTIONS
        )
        response_rows = responses.in_final_buckets(
            joined.filter("row_id IS NULL").select("bucket", *_RESPONSE_DTYPES)
        )
        response_rows = response_rows.repartition("bucket").sortWithinPartitions(
            "bucket"
        )
        gains = response_rows.mapInArrow(
            aggregate_responses, f"row_id long, {_GAINS_SCHEMA}"
        )
        return joined.filter("row_id IS NOT NULL").unionByName(
            gains, allowMissingColumns=True
        )


class _BucketJoin:
    """A task-local hash join on packed keys. In each bucket, tree entries (build side) precede requests (probe side)."""

    def __init__(self, entries: Exchange, requests: Exchange):
        self._entries, self._requests = entries, requests
        self._bucket = None
        self._parts = []
        self._table = None
        self._index = None

    def gains(self, batch: pa.RecordBatch) -> Iterator[pa.Table]:
        """Consume the next batch and yield the requesting ``row_id`` and the gains for every matched key."""
        buckets = batch["bucket"].to_numpy()
        is_request = batch["key"].is_null().to_numpy(zero_copy_only=False)
        for start, stop in pairwise(
            [*find_run_starts(buckets, is_request), len(batch)]
        ):
            if buckets[start] != self._bucket:
                self._bucket, self._parts, self._table = (
                    buckets[start],
                    [batch[:0]],
                    None,
                )
            if not is_request[start]:
                self._parts.append(batch[start:stop])
                continue
            if self._table is None:
                key, gain, is_word = self._entries.unpack(
                    pa.concat_batches(self._parts)
                ).values()
                self._table = _totals(
                    pa.table(
                        [key, 1 * is_word, gain * is_word, gain],
                        ["key", *_LOOKUP_COLUMNS],
                    ),
                    ["key"],
                )
                self._parts, self._index = [], pd.Index(self._table["key"].to_numpy())
            lookup_keys, row_ids = self._requests.unpack(batch[start:stop]).values()
            indices = self._index.get_indexer(lookup_keys)
            yield self._table.take(indices[indices != _NONE]).set_column(
                0, "row_id", [row_ids[indices != _NONE]]
            )


def fit(
    docs: DataFrame,
    max_context: int = 3,
    min_share: float = 1e-6,
    min_count: int = 5,
    min_divergence: float = 8.0,
    prior_weight: float = 30.0,
) -> SuffixTree:
    """Fit a tree on the ``text`` column. Each text is tokenized into ASCII-lowercased words plus an end token.

    A sequence is considered if it occurs at least ``min_count`` times, regardless of corpus size. A context becomes
    a node if its likelihood-ratio statistic against its suffix exceeds ``min_divergence`` per word that it lists. A
    node's distribution is smoothed with ``prior_weight`` pseudo-observations from its suffix's distribution.

    ``min_share`` does not affect scores. Sequences with at least this relative frequency (at most 1 / ``min_share``
    per length) are looked up map-side instead of joined.

    A null text is treated as empty, and rows are not deduplicated. With empty input, every token has probability 1.
    """
    if not 0 < min_share <= 1 or prior_weight <= 0:
        raise ValueError(
            "min_share lies above 0 and at most at 1, and prior_weight is positive"
        )

    # Only tables materialized in the caller's scope outlive this call.
    materialize_in_caller_scope = partial(copy_context().run, materialize)
    with small_footprint(docs.sparkSession), scratch_scope():
        texts = docs.selectExpr("string(text) AS text")
        n_buckets = get_bucket_count(
            texts.selectExpr("zeroifnull(sum(octet_length(text)))").first()[0]
            // _BYTES_PER_WORD
        )
        vocabulary = materialize(
            _count_frequent_sequences(texts, (), 1, n_buckets).select("key", "n")
        )
        vocab_size, n_tokens = vocabulary.agg(
            count("*"), zeroifnull(F.sum("n"))
        ).first()
        normalizer = n_tokens + PSEUDO_COUNT * (vocab_size + 1)
        is_common = col("n") >= max(min_count, math.ceil(min_share * n_tokens))
        current_level = vocabulary.filter(col("n") >= min_count).withColumn(
            "probability", (col("n") + PSEUDO_COUNT) / normalizer
        )
        levels, bloom_filters = (
            Level(
                *_collect_level_arrays(current_level.filter(is_common), "probability")
            ),
        ), ()
        factors = vocabulary.selectExpr("key", "n", "1D AS factor").limit(0)
        while len(bloom_filters) < max_context and not current_level.isEmpty():
            bloom_filters += (BloomFilter.of(current_level),)
            sequence_counts = materialize(
                _count_frequent_sequences(texts, bloom_filters, min_count, n_buckets)
            )
            nodes, current_level = _test_contexts(
                current_level, sequence_counts, min_divergence, prior_weight
            )
            if len(levels[-1].keys):
                contexts, _, escapes = _collect_level_arrays(
                    nodes.filter(is_common), "factor"
                )
                escapes = np.append(escapes, 1)[contexts.get_indexer(levels[-1].keys)]
                levels += (
                    Level(
                        *_collect_level_arrays(
                            current_level.filter(is_common), "factor"
                        ),
                        escapes,
                    ),
                )
            factors = factors.unionByName(nodes).unionByName(
                current_level.drop("probability")
            )
        rare_sequences = materialize_in_caller_scope(
            factors.filter(~is_common)
            .filter("factor != 1")
            .selectExpr("key", "log10(factor) AS gain")
        )
        rare_words = materialize_in_caller_scope(
            vocabulary.filter(~is_common).withColumnRenamed("key", "word")
        )
        bloom_filter = BloomFilter.of(
            rare_sequences.select("key").union(rare_words.select("word"))
        )
    return SuffixTree(
        levels,
        rare_words,
        rare_sequences,
        bloom_filter,
        len(bloom_filters) + 1,
        n_tokens,
        PSEUDO_COUNT / normalizer,
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token hashes of all texts and the token count per text."""
    hashes, word_counts = hash_words(pc.ascii_lower(texts))
    return (
        np.insert(hashes.view(np.int64), np.cumsum(word_counts), _END_TOKEN),
        word_counts + 1,
    )


def _key(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Combine context (all but the last word) and suffix (all but the first) hashes. A unigram is the suffix of context 0."""
    return mix64(contexts.view(np.uint64)).view(np.int64) ^ suffixes


def _extend_sequences(
    tokens: np.ndarray, ends: np.ndarray, sequences: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge sequences ending at adjacent tokens of a document. Return the new end positions, contexts and suffixes."""
    left_indices = np.flatnonzero(
        (np.diff(ends) == 1) & (tokens[ends[:-1]] != _END_TOKEN)
    )
    return ends[left_indices + 1], sequences[left_indices], sequences[left_indices + 1]


def _generate_candidates(
    sieves: tuple[BloomFilter, ...], batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the next level's candidate contexts and suffixes. A sequence can be frequent only if both of these are."""
    tokens = _tokenize(batch["text"])[0]
    ends = np.arange(len(tokens))
    contexts = np.zeros_like(tokens)
    suffixes = tokens
    for bloom_filter in sieves:
        sequences = _key(contexts, suffixes)
        matches = np.flatnonzero(bloom_filter.passes(sequences))
        ends, contexts, suffixes = _extend_sequences(
            tokens, ends[matches], sequences[matches]
        )
    return contexts, suffixes


def _compute_gains(levels: tuple[Level, ...]) -> list[np.ndarray]:
    """Return, per level, each sequence's log10 gain for its last word and the next token, plus a trailing 0 for misses."""
    factors = [np.ones(len(levels[0].keys)), *(level.factors for level in levels[1:])]
    escapes = [*(level.escapes for level in levels[1:]), 1]
    return [
        np.append(np.log10(factor * escape), 0)
        for factor, escape in zip(factors, escapes)
    ]


def _test_contexts(
    above: DataFrame,
    sequence_counts: DataFrame,
    min_divergence: float,
    prior_weight: float,
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes (key, n, factor) selected from ``above``, and the next level (key, n, probability, factor).

    Words that a context does not list are pooled into one outcome, whose mass is split by the suffix's distribution.
    """
    n, suffix_prob, context_count, escape = map(
        col, ("n", "inherited", "visits", "escape")
    )
    listed = sequence_counts.join(
        above.selectExpr("key AS suffix", "probability AS inherited"), "suffix"
    )
    contexts = listed.groupBy(col("context").alias("key")).agg(
        count("*").alias("words"),
        F.sum(n).alias("listed_count"),
        F.sum(suffix_prob).alias("listed_share"),
        F.sum(n * log(n / suffix_prob)).alias("surprise"),
    )
    unlisted_count = n - col("listed_count")
    # Unseen words always have some probability mass, so clamp to keep rounding from eliminating it.
    unlisted_share = greatest(1 - col("listed_share"), lit(math.ulp(1)))
    divergence = col("surprise") - col("listed_count") * log(n)
    divergence += unlisted_count * log(
        greatest(unlisted_count, lit(1)) / (n * unlisted_share)
    )
    nodes = contexts.join(above, "key").filter(
        2 * divergence > min_divergence * col("words")
    )
    nodes = nodes.select(
        "key",
        "n",
        ((unlisted_count / unlisted_share + prior_weight) / (n + prior_weight)).alias(
            "factor"
        ),
    )
    nodes = materialize(nodes)

    smoothed = (n + prior_weight * suffix_prob) / (context_count + prior_weight)
    level = listed.join(
        nodes.selectExpr("key AS context", "n AS visits", "factor AS escape"),
        "context",
        "left",
    )
    probability = coalesce(smoothed, suffix_prob)
    factor = coalesce(smoothed / (suffix_prob * escape), lit(1.0))
    return nodes, materialize(
        level.select(
            "key", "n", probability.alias("probability"), factor.alias("factor")
        )
    )


def _count_frequent_sequences(
    texts: DataFrame, sieves: tuple[BloomFilter, ...], least: int, n_buckets: int
) -> DataFrame:
    """Return exact counts (key, context, suffix, n) of the ``_generate_candidates`` sequences with n >= ``least``.

    Tasks pre-aggregate and shuffle their counts as arrays, so hot keys cause no skew. Each bucket is aggregated as it
    streams in. If it has too many distinct keys for one task to hold, it emits partial sums for Spark to merge. The
    texts are re-tokenized for every level, since storing their hashes would take twice as much space as the texts.
    """
    max_buffered_rows = _HELD_COUNTS
    columns = {"context": "<i8", "suffix": "<i8", "n": "<u4"}
    exchange = Exchange(
        columns, lambda entries: _key(entries["context"], entries["suffix"]), n_buckets
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(
            map(
                partial(_generate_candidates, sieves),
                slices(batches, "text", _TEXT_BYTES),
            ),
            _SLICES_PER_AGGREGATION,
        ):
            contexts, suffixes = map(np.concatenate, zip(*chunk))
            codes, keys = pd.factorize(_key(contexts, suffixes))
            key_indices = np.empty(len(keys), int)
            key_indices[codes] = np.arange(len(codes))
            yield exchange.pack(
                {
                    "context": contexts[key_indices],
                    "suffix": suffixes[key_indices],
                    "n": np.bincount(codes),
                }
            )

    def add_key_column(sums: pa.Table) -> Iterator[pa.RecordBatch]:
        for batch in sums.to_batches():
            yield batch.append_column(
                "key",
                pa.array(_key(batch["context"].to_numpy(), batch["suffix"].to_numpy())),
            )

    def aggregate_bucket(bucket: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        is_complete = True
        group_keys = ["context", "suffix"]
        for batch in bucket:
            if sum(map(len, buffer)) > max_buffered_rows:
                buffer = [_totals(pa.concat_tables(buffer), group_keys)]
                if 2 * len(buffer[0]) > max_buffered_rows:
                    yield from add_key_column(buffer.pop())
                    is_complete = False
            buffer.append(
                pa.table(
                    {
                        name: values.astype(int)
                        for name, values in exchange.unpack(batch).items()
                    }
                )
            )
        yield from add_key_column(
            _totals(pa.concat_tables(buffer), group_keys).filter(
                pc.field("n") >= (least if is_complete else 0)
            )
        )

    packed = exchange.in_final_buckets(
        texts.mapInArrow(count_partition, exchange.schema)
    )
    sums = packed.groupBy("bucket").applyInArrow(
        aggregate_bucket, "context long, suffix long, n long, key long"
    )
    return (
        sums.groupBy("key", "context", "suffix")
        .agg(F.sum("n").alias("n"))
        .filter(col("n") >= least)
    )


def _totals(table: pa.Table, keys: list[str]) -> pa.Table:
    """Group by ``keys`` and sum all other columns. The key columns come first in the result."""
    value_columns = [name for name in table.column_names if name not in keys]
    sums = table.group_by(keys, use_threads=False).aggregate(
        [(name, "sum") for name in value_columns]
    )
    return pa.table(
        {name: sums[name] for name in keys}
        | {name: sums[f"{name}_sum"] for name in value_columns}
    )


def _collect_level_arrays(
    common_sequences: DataFrame, value: str
) -> tuple[pd.Index, np.ndarray, np.ndarray]:
    table = common_sequences.select("key", "n", value).toArrow().sort_by("key")
    return (
        pd.Index(table["key"].to_numpy()),
        table["n"].to_numpy(),
        table[value].to_numpy(),
    )
