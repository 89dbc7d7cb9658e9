"""Text scoring with a hierarchical Pitman-Yor language model (Teh, ACL 2006) trained on the corpus.

The model uses the Chinese restaurant franchise representation: each context is a restaurant, each word following it
is a dish, and its tables are the customers of its parent, the context without its oldest word. The root is the empty
context, whose base distribution is uniform over the vocabulary plus one unknown word.

The model retains every n-gram and is never collected on one machine. Work is distributed over three address types:

* A *block* is a chunk of the corpus. It requests each of its distinct n-grams once, regardless of frequency.
* A *shard* samples table counts, at every context length, for the n-grams whose last two words hash to it. This
  spreads even the most frequent context across all shards.
* An *aggregator* (``keeper`` in method names) sums the shards' counts for the contexts and words that hash to it,
  and samples the root's table counts.

Each sweep resamples all shards in parallel, conditioned on the previous sweep's totals, as in the distributed Gibbs
sampling of Newman et al. (JMLR 2009). Sampling is seeded by address and sweep, so task retries are deterministic
and scores do not depend on the input partitioning.

Only counts change between sweeps, so only counts are shuffled. The shards' dishes and keys, and the aggregators'
mapping from counts to keys, are written once and bucketed by address.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, monotonically_increasing_id

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    mix64,
    sum_by_group,
)
from tallyhouse.llm.parcels import (
    MESSAGE_SCHEMA,
    FixedWidthCodec,
    DeltaCodec,
    VarintCodec,
    Topic,
    filter_by_topic,
    pack_state,
    deliver,
    map_messages,
    report,
    sum_reported_metrics,
    select,
    unpack_state,
)
from tallyhouse.llm.seating import PitmanYorPrior, Seating
from tallyhouse.llm.texts import TokenizedTexts, hash_strings, iter_text_batches
from tallyhouse.scratch import bucketed, materialize, release, workspace

BLOCK_BYTES = 12 * 2**20

# Word counts are keyed by a 64-bit hash. The model's word and context keys are truncated to 48 bits.
_KEY_BYTES = 6
_WORDS = Topic("words", (FixedWidthCodec(8), VarintCodec()))
_WORD_COUNTS = Topic("word counts", (VarintCodec(),))
_LOG_PROBABILITIES = Topic("log probabilities", (FixedWidthCodec(4),))


@dataclass(frozen=True)
class LanguageModelConfig:
    """Configuration for the language model and its Gibbs sampler.

    ``priors`` has one entry per context length, starting at the root: two for a bigram model, three for a trigram
    model. Predictions are averaged over ``samples`` sweeps, after discarding ``burn_in`` sweeps.
    """

    priors: tuple[PitmanYorPrior, ...] = (PitmanYorPrior(), PitmanYorPrior())
    burn_in: int = 3
    samples: int = 3
    seed: int = 0
    shard_tokens: int = 2_000_000

    def __post_init__(self) -> None:
        if self.order < 2 or self.samples < 1 or self.burn_in < 0:
            raise ValueError(
                "a model needs two levels of restaurants and one sample at least"
            )

    @property
    def order(self) -> int:
        return len(self.priors)


def score_texts(
    documents: DataFrame,
    training: Column,
    config: LanguageModelConfig = LanguageModelConfig(),
    per_token: bool = False,
) -> DataFrame:
    """Train a language model on the documents where ``training`` is true, then score every document.

    Texts are tokenized into ASCII-lowercased words plus one end-of-sequence (EOS) token. Returns for each input row:

    * ``doc_id``, ``training``, ``n_tokens`` and ``n_known``, the number of its tokens seen in training;
    * ``train_tokens``, the number of tokens in the training data;
    * ``base_score``, the text's log10 probability under a unigram baseline with add-half smoothing;
    * ``score``, its log10 probability under the model, and the per-token ``perplexity``;
    * ``token_scores``, the per-token terms of ``score``, if ``per_token`` is set.

    A null text is treated as empty and has only the EOS token. A null ``training`` is treated as false. Null and
    duplicate ids are passed through, and duplicate rows are each counted. Texts are never truncated. With no training
    rows every score is 0. Empty input returns an empty result, and other columns are ignored.
    """
    input_df = documents.select(
        col("doc_id").cast("long"),
        coalesce(training, lit(False)).alias("training"),
        col("text").cast("string"),
    )
    with workspace(documents.sparkSession) as keep:
        corpus = input_df.mapInArrow(_build_blocks, MESSAGE_SCHEMA)
        corpus = materialize(
            corpus.withColumn("address", monotonically_increasing_id())
        )
        blocks = filter_by_topic(corpus, "block")
        (num_tokens,) = sum_reported_metrics(corpus, "size", 1)
        num_shards = max(1, ceil(num_tokens / config.shard_tokens))

        word_counts = materialize(
            deliver(
                _count_words,
                map_messages(partial(_emit_block_words, num_shards), blocks),
            )
        )
        vocab_size, train_tokens = sum_reported_metrics(word_counts, "vocabulary", 2)
        log_probs = _estimate_log_probabilities(
            _Franchise(config, num_shards, vocab_size), blocks
        )

        schema = "doc_id long, training boolean, n_tokens long, n_known long, base_score double, score double"
        score_fn = partial(
            _score_block,
            config.order,
            num_shards,
            train_tokens + 0.5 * (vocab_size + 1),
            per_token,
        )
        messages = (blocks, filter_by_topic(word_counts, _WORD_COUNTS.name), log_probs)
        scores = keep(
            deliver(
                score_fn,
                *messages,
                schema=schema + ", token_scores array<float>" * per_token,
            )
        )
    return scores.withColumns(
        {
            "train_tokens": lit(train_tokens).cast("long"),
            "perplexity": expr("pow(10, -score / n_tokens)"),
        }
    )


def _estimate_log_probabilities(sampler: _Franchise, blocks: DataFrame) -> DataFrame:
    """Run the sampler and return messages with the log10 probabilities of each block's n-grams."""
    ngrams = map_messages(sampler.list_ngrams, blocks)
    with bucketed(
        deliver(sampler.open_shard, ngrams),
        "address",
        sampler.places,
        partition_by="topic",
    ) as shards:
        keys = map_messages(sampler.list_keys, filter_by_topic(shards, "keys"))
        with bucketed(
            deliver(sampler.open_keeper, keys), "address", sampler.places
        ) as aggregators:
            samples = _sample_seatings(
                sampler, filter_by_topic(shards, "dishes", "keys"), aggregators
            )
        predict = partial(sampler.predict, list(samples))
        seatings = map(_filter_shard_messages, samples.values())
        log_probs = materialize(
            deliver(
                predict,
                *seatings,
                resident=filter_by_topic(shards, "dishes", "requests"),
            )
        )
    release(*samples.values())
    return log_probs


def _sample_seatings(
    sampler: _Franchise, shards: DataFrame, aggregators: DataFrame
) -> dict[_SweepState, DataFrame]:
    """Run the Gibbs sweeps and return the materialized seating arrangement of each sweep after burn-in."""
    seating = shards.sparkSession.createDataFrame([], MESSAGE_SCHEMA).limit(0)
    # Sweep 0 only aggregates the initial state, in which each dish has one table.
    sweep = _SweepState(-1, 0, sampler.vocabulary)
    samples = {}
    for sweep_idx in range(1 + sampler.model.burn_in + sampler.model.samples):
        shard_counts = deliver(
            partial(sampler.reseat_shard, sweep),
            _filter_shard_messages(seating),
            resident=shards,
        )
        resampled = materialize(
            deliver(
                partial(sampler.keep_totals, sweep), shard_counts, resident=aggregators
            )
        )
        if sweep not in samples:
            release(seating)
        sweep = _SweepState(sweep_idx, *sum_reported_metrics(resampled, "root", 2))
        seating = resampled
        if sweep_idx > sampler.model.burn_in:
            samples[sweep] = seating
    return samples


@dataclass(frozen=True)
class _Block:
    """A batch of tokenized documents. ``tokens`` are indices into ``vocabulary``, the block's sorted word hashes."""

    doc_ids: np.ndarray
    without_id: np.ndarray
    training: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray
    vocabulary: np.ndarray

    def training_counts(self, group_ids: np.ndarray, count: int) -> np.ndarray:
        return sum_by_group(
            group_ids[np.repeat(self.training > 0, self.lengths)], count
        )

    def ngrams(
        self, order: int, shards: int
    ) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """Return the distinct n-grams' shard ids and word keys (last word first), and each token's n-gram index.

        N-grams are sorted by shard, then by oldest word. Each text is left-padded with EOS tokens.
        """
        positions = concat_ranges(0, self.lengths)
        ngram_ids, word_ids = self.tokens, [np.arange(len(self.vocabulary))]
        for lag in range(1, order):
            lagged_tokens = np.where(
                positions >= lag, np.roll(self.tokens, lag), self.tokens[-1]
            )
            packed_ngrams, ngram_ids = np.unique(
                lagged_tokens * len(word_ids[0]) + ngram_ids, return_inverse=True
            )
            first_word_ids, suffix_ids = np.divmod(packed_ngrams, len(word_ids[0]))
            word_ids = [*(column[suffix_ids] for column in word_ids), first_word_ids]
        keys = [_hashes_to_keys(self.vocabulary)[column] for column in word_ids]
        shard_ids = _range_partition(_combine_keys(keys[0], keys[1]), shards)
        sort_order = np.argsort(
            shard_ids.astype(np.min_scalar_type(shards)), kind="stable"
        )
        inverse_order = np.empty_like(sort_order)
        inverse_order[sort_order] = np.arange(len(sort_order))
        return (
            shard_ids[sort_order],
            [column[sort_order] for column in keys],
            inverse_order[ngram_ids],
        )


@dataclass(frozen=True)
class _Level:
    """A shard's per-dish counts at one context length, with restaurant totals aggregated across all shards.

    ``parent`` indexes the same dish one level closer to the root, and ``restaurant`` indexes into ``restaurants``.
    """

    parent: np.ndarray
    restaurant: np.ndarray
    dishes: Seating
    restaurants: Seating


@dataclass(frozen=True)
class _SweepState:
    """Global state of a completed sweep, shared with every address: its number and the root restaurant's totals."""

    number: int
    root_customers: int
    root_tables: int


@dataclass(frozen=True)
class _Franchise:
    """The sampler's message handlers, for a model partitioned across ``places`` shards and as many aggregators."""

    model: LanguageModelConfig
    places: int
    vocabulary: int

    @property
    def _ngrams(self) -> Topic:
        return Topic(
            "n-grams",
            (
                VarintCodec(),
                *[FixedWidthCodec(_KEY_BYTES)] * (self.model.order - 1),
                DeltaCodec(),
            ),
        )

    def list_ngrams(self, address: int, inbox: pa.Table) -> Iterator[pa.Table]:
        block = _Block(*unpack_state(inbox, "block"))
        shard_ids, keys, ngram_ids = block.ngrams(self.model.order, self.places)
        yield self._ngrams.post(
            address, shard_ids, block.training_counts(ngram_ids, len(shard_ids)), *keys
        )

    def open_shard(self, address: int, inbox: pa.Table) -> Iterator[pa.Table]:
        """Deduplicate the blocks' n-grams into dishes and index each dish's restaurant and parent."""
        senders, counts, word_keys, *history = self._ngrams.read(inbox)
        unique_words, dish_ids = np.unique(word_keys, return_inverse=True)
        keys = [unique_words]
        links = []
        context_keys = None
        num_dishes = len(unique_words)
        for lagged_keys in history:
            context_keys = (
                lagged_keys
                if context_keys is None
                else _combine_keys(context_keys, lagged_keys)
            )
            unique_contexts, context_ids = np.unique(context_keys, return_inverse=True)
            dishes, dish_ids = np.unique(
                context_ids * num_dishes + dish_ids, return_inverse=True
            )
            keys.append(unique_contexts)
            links += [
                dishes % num_dishes,
                sum_by_group(dishes // num_dishes, len(unique_contexts)),
            ]
            num_dishes = len(dishes)
        yield pack_state("keys", address, *keys)
        yield pack_state(
            "dishes", address, sum_by_group(dish_ids, num_dishes, counts), *links
        )
        # Each block's requests are in dish order, so delta encoding produces small values.
        deltas = np.diff(dish_ids, prepend=0) % num_dishes
        yield pack_state(
            "requests", address, *np.unique(senders, return_counts=True), deltas
        )

    def list_keys(self, address: int, inbox: pa.Table) -> Iterator[pa.Table]:
        """Send a shard's word and context keys to the aggregators, in the order its counts will be sent."""
        for depth, keys in enumerate(unpack_state(inbox, "keys")):
            yield _keys_topic(depth).post(
                address, _range_partition(keys, self.places), keys
            )

    def open_keeper(self, address: int, inbox: pa.Table) -> Iterator[pa.Table]:
        """Assign a slot to each distinct key and record the slot of each count the shards will send."""
        keys_by_depth = (
            _keys_topic(depth).read(inbox)[1] for depth in range(self.model.order)
        )
        yield pack_state(
            "slots",
            address,
            *(np.unique(keys, return_inverse=True)[1] for keys in keys_by_depth),
        )

    def reseat_shard(
        self, last: _SweepState, address: int, inbox: pa.Table
    ) -> Iterator[pa.Table]:
        """Sample dish probabilities top-down from the root, then resample table counts bottom-up."""
        rng = np.random.default_rng([self.model.seed, last.number + 1, address, 0])
        customers, links = _read_shard_structure(inbox)
        keys = unpack_state(inbox, "keys")
        levels = self._levels(last, inbox) if last.number >= 0 else []
        probs = [np.array([1 / (self.vocabulary + 1)])]
        for prior, level in zip(self.model.priors, levels[:-1]):
            level_counts = (level.dishes, level.restaurants[level.restaurant])
            probs.append(prior.draw_shares(*level_counts, probs[-1][level.parent], rng))

        tables_by_level = []
        for depth in reversed(range(1, self.model.order)):
            parent_ids, context_ids = links[depth - 1]
            tables = np.minimum(customers, 1)
            if levels:
                total_tables = levels[depth].restaurants.tables
                prior = self.model.priors[depth]
                tables = prior.draw_tables(
                    customers, context_ids, total_tables, probs[depth][parent_ids], rng
                )
            subtotals = (
                sum_by_group(context_ids, len(keys[depth]), counts)
                for counts in (customers, tables)
            )
            yield _counts_topic(depth).post(
                address, _range_partition(keys[depth], self.places), *subtotals
            )
            tables_by_level.insert(0, tables)
            customers = sum_by_group(parent_ids, 0, tables)
        yield _counts_topic(0).post(
            address, _range_partition(keys[0], self.places), customers
        )
        yield pack_state(f"tables {last.number + 1}", address, *tables_by_level)

    def keep_totals(
        self, last: _SweepState, address: int, inbox: pa.Table
    ) -> Iterator[pa.Table]:
        """Sum counts across shards, sample the root's table counts and send the totals back to each shard."""
        sweep_idx = last.number + 1
        yield select(inbox, f"tables {sweep_idx}")
        if not len(select(inbox, "slots")):
            # No keys hash to this address, so it only hosts a shard and has nothing to aggregate.
            return
        for depth, slots in enumerate(unpack_state(inbox, "slots")):
            senders, *counts = _counts_topic(depth).read(inbox)
            totals = [sum_by_group(slots, 0, column) for column in counts]
            if depth == 0:
                rng = np.random.default_rng([self.model.seed, sweep_idx, address, 1])
                uniform_probs = np.full(len(totals[0]), 1 / (self.vocabulary + 1))
                root = (np.zeros_like(totals[0]), np.array([last.root_tables]))
                totals.append(
                    self.model.priors[0].draw_tables(
                        totals[0], *root, uniform_probs, rng
                    )
                )
                yield report("root", address, *(int(column.sum()) for column in totals))
            yield _totals_topic(depth, sweep_idx).post(
                address, senders, *(column[slots] for column in totals)
            )

    def predict(
        self, samples: list[_SweepState], address: int, inbox: pa.Table
    ) -> Iterator[pa.Table]:
        """Average the predictive probabilities over the samples and send their log10 to the requesting blocks."""
        mean_probs = 0
        for sweep in samples:
            probs = np.array([1 / (self.vocabulary + 1)])
            for prior, level in zip(self.model.priors, self._levels(sweep, inbox)):
                level_counts = (level.dishes, level.restaurants[level.restaurant])
                probs = prior.predict(*level_counts, probs[level.parent])
            mean_probs = mean_probs + probs / len(samples)
        senders, counts, deltas = unpack_state(inbox, "requests")
        log_prob_bits = (
            np.log10(mean_probs)
            .astype(np.float32)
            .view(np.uint32)[np.cumsum(deltas) % len(mean_probs)]
        )
        yield _LOG_PROBABILITIES.post(
            address, np.repeat(senders, counts), log_prob_bits
        )

    def _levels(self, sweep: _SweepState, inbox: pa.Table) -> list[_Level]:
        """Reconstruct a shard's counts at each level after ``sweep``, starting at the root."""
        customers, links = _read_shard_structure(inbox)
        tables_by_level = unpack_state(inbox, f"tables {sweep.number}")
        totals = [
            Seating(*_totals_topic(depth, sweep.number).read(inbox)[1:])
            for depth in range(self.model.order)
        ]
        levels = []
        for (parent_ids, context_ids), tables, level_totals in reversed(
            list(zip(links, tables_by_level, totals[1:]))
        ):
            levels.insert(
                0,
                _Level(
                    parent_ids, context_ids, Seating(customers, tables), level_totals
                ),
            )
            customers = sum_by_group(parent_ids, 0, tables)
        root = Seating(np.array([sweep.root_customers]), np.array([sweep.root_tables]))
        return [
            _Level(np.zeros_like(customers), np.zeros_like(customers), totals[0], root),
            *levels,
        ]


def _build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_batches(batch["text"], BLOCK_BYTES):
            tokenized = TokenizedTexts.of(pc.ascii_lower(texts))
            # Use the empty string as the EOS token, since it can never occur as a word.
            hashes = np.append(
                hash_strings(tokenized.vocabulary), hash_strings(pa.array([""]))
            )
            vocabulary, vocab_ids = np.unique(hashes, return_inverse=True)
            tokens = np.insert(
                vocab_ids[tokenized.ids],
                lengths_to_offsets(tokenized.counts)[1:],
                vocab_ids[-1],
            )
            doc_ids = batch["doc_id"][rows]
            columns = (doc_ids.fill_null(0), doc_ids.is_null(), batch["training"][rows])
            doc_arrays = (column.to_numpy(zero_copy_only=False) for column in columns)
            yield from pack_state(
                "block", 0, *doc_arrays, tokenized.counts + 1, tokens, vocabulary
            ).to_batches()
            yield from report("size", 0, len(tokens)).to_batches()


def _emit_block_words(
    num_aggregators: int, address: int, inbox: pa.Table
) -> Iterator[pa.Table]:
    block = _Block(*unpack_state(inbox, "block"))
    counts = block.training_counts(block.tokens, len(block.vocabulary))
    yield _WORDS.post(
        address,
        _range_partition(_hashes_to_keys(block.vocabulary), num_aggregators),
        block.vocabulary,
        counts,
    )


def _count_words(address: int, inbox: pa.Table) -> Iterator[pa.Table]:
    senders, hashes, counts = _WORDS.read(inbox)
    unique_hashes, word_ids = np.unique(hashes, return_inverse=True)
    totals = sum_by_group(word_ids, len(unique_hashes), counts)
    yield report(
        "vocabulary", address, int(np.count_nonzero(totals)), int(totals.sum())
    )
    yield _WORD_COUNTS.post(address, senders, totals[word_ids])


def _score_block(
    order: int,
    shards: int,
    smoothed_total: float,
    per_token: bool,
    _: int,
    inbox: pa.Table,
) -> Iterator[pa.Table]:
    block = _Block(*unpack_state(inbox, "block"))
    _, counts = _WORD_COUNTS.read(inbox)
    _, log_prob_bits = _LOG_PROBABILITIES.read(inbox)
    token_scores = log_prob_bits.astype(np.uint32).view(np.float32)[
        block.ngrams(order, shards)[2]
    ]
    offsets = lengths_to_offsets(block.lengths)
    scores = {
        "doc_id": pa.array(block.doc_ids, mask=block.without_id > 0),
        "training": block.training > 0,
        "n_tokens": block.lengths,
        "n_known": np.add.reduceat(
            (counts > 0)[block.tokens], offsets[:-1], dtype=np.int64
        ),
        "base_score": np.add.reduceat(
            np.log10((counts + 0.5) / smoothed_total)[block.tokens], offsets[:-1]
        ),
        "score": np.add.reduceat(token_scores, offsets[:-1], dtype=np.float64),
    }
    if per_token:
        scores["token_scores"] = pa.ListArray.from_arrays(offsets, token_scores)
    yield pa.table(scores)


def _read_shard_structure(
    inbox: pa.Table,
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Return a shard's highest-order n-gram counts and the parent and context indices of each non-root level."""
    customers, *links = unpack_state(inbox, "dishes")
    return customers, [
        (parents, lengths_to_segment_ids(sizes))
        for parents, sizes in zip(links[::2], links[1::2])
    ]


def _filter_shard_messages(messages: DataFrame) -> DataFrame:
    return messages.filter("topic <> 'root'")


def _keys_topic(depth: int) -> Topic:
    return Topic(f"keys {depth}", (FixedWidthCodec(_KEY_BYTES),))


def _counts_topic(depth: int) -> Topic:
    """Return the topic for shard counts: customers per word at the root, otherwise customers and tables per context."""
    return Topic(f"tallies {depth}", (VarintCodec(),) * (2 if depth else 1))


def _totals_topic(depth: int, sweep_idx: int) -> Topic:
    return Topic(f"totals {depth} {sweep_idx}", (VarintCodec(), VarintCodec()))


def _hashes_to_keys(hashes: np.ndarray) -> np.ndarray:
    return (hashes.view(np.uint64) >> np.uint64(64 - 8 * _KEY_BYTES)).view(np.int64)


def _combine_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _hashes_to_keys(mix64(mix64(left.view(np.uint64)) + right.view(np.uint64)))


def _range_partition(keys: np.ndarray, places: int) -> np.ndarray:
    """Range-partition keys across ``places`` addresses, so that sorted keys are also sorted by address."""
    return (keys >> (8 * _KEY_BYTES - 32)) * places >> 32
