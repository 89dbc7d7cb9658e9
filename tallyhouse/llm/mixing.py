"""Temperature-based source mixing using only built-in Spark functions.

A source's weight is its token share raised to an exponent and then normalized: 1 keeps the natural distribution and
0 weights all sources equally. The token budget is allocated by weight. Each source is split into blocks, which are
reshuffled every epoch and sampled until the source's budget is exhausted. As a result, no document is repeated until
every document in its source has been sampled once.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    lit,
    regexp_count,
    shiftright,
    struct,
)

from tallyhouse.llm.rows import document_key, pack_row
from tallyhouse.llm.texts import WORD_PATTERN
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.running import RunningTotal, running_totals
from tallyhouse.scratch import materialize, workspace

ADDED_COLUMNS = ("n_tokens", "epoch", "position", "weight", "exponent")

# Each Spark job evaluates every candidate exponent that five bisection steps could need.
_BISECTION_STEPS_PER_JOB = 5
_BISECTION_JOBS = 4


@dataclass(frozen=True)
class MixtureConfig:
    """Settings that control how much the source distribution is flattened.

    The entropy of the weights is raised to ``target_entropy`` nats or, if that is unset, by the fraction ``flattening``
    of the gap between the natural and uniform distributions. Flattening is capped so that no source exceeds
    ``most_epochs`` epochs. ``budget`` is the number of tokens to sample and defaults to the corpus size.
    """

    flattening: float = 0.75
    target_entropy: float | None = None
    most_epochs: float = 2.0
    budget: int | None = None
    block_tokens: int = 250_000
    seed: int = 0


def mix_sources(
    documents: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    token_count: Column | None = None,
) -> DataFrame:
    """Return one row for each time a document is sampled, with these columns added or replaced:

    * ``n_tokens``: ``token_count`` if given, otherwise the word count plus one end token; always at least 1;
    * ``epoch``: the number of times the document was previously sampled;
    * ``position``: a sort key from 0 to 1 that maintains the source weights throughout the sorted stream;
    * ``weight`` and ``exponent``: the source's target token share and the exponent used to compute it.

    Each source meets its budget to within half a document. Null sources are treated as a single source. Null and
    empty texts count as one token, and long texts are never truncated. Rows with the same id, source and text are
    sampled together. Sources of equal size get equal weights. Empty input returns an empty result. Raises
    ``ValueError`` if no mixture can meet the budget within ``most_epochs``.
    """
    with workspace(documents.sparkSession) as persist_result:
        samples = persist_result(
            _plan_samples(documents, config, token_count).select(
                "origin", "key", *ADDED_COLUMNS
            )
        )
    rows = documents.select(
        *_sampling_unit_columns(), pack_row(documents, ADDED_COLUMNS)
    )
    return lookup(rows, samples, ["origin", "key"], how="inner").select(
        "row.*", *ADDED_COLUMNS
    )


def resample_documents(
    documents: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    token_count: Column | None = None,
) -> DataFrame:
    """Return the same rows as :func:`mix_sources`, with only the input columns.

    Text is never shuffled. A document's sort key in each epoch can be computed from its own row, so it only needs
    the cutoff key at which its source's budget is exhausted.
    """
    with workspace(documents.sparkSession) as persist_result:
        samples = _plan_samples(documents, config, token_count)
        cutoffs = persist_result(
            samples.groupBy("origin", "supply").agg(
                F.max(_sample_sort_key(config)).alias("end")
            )
        )
    source_keys = documents.select(_sampling_unit_columns()[0])
    rows = lookup(
        documents.select(*_sampling_unit_columns(), pack_row(documents)),
        cutoffs,
        ["origin"],
        how="inner",
        keys_from=source_keys,
    )
    return (
        rows.select(
            "*", _block_number(config), expr("explode(sequence(0, end.epoch)) AS epoch")
        )
        .filter(_sample_sort_key(config) <= col("end"))
        .select("row.*")
    )


def compute_source_weights(
    sources: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Add ``exponent``, ``weight`` and token ``budget`` columns, given one row per source with its token count in ``supply``."""
    num_sources, total_tokens = sources.selectExpr(
        "count(*)", "coalesce(sum(supply), 0)"
    ).first()
    budget = total_tokens if config.budget is None else config.budget
    exponent, normalizer = (
        _bisect_exponent(sources, num_sources, budget, config)
        if num_sources
        else (1.0, 1.0)
    )
    weight = F.pow("supply", lit(exponent)) / normalizer
    return sources.withColumns(
        {"exponent": lit(exponent), "weight": weight, "budget": weight * budget}
    )


def _plan_samples(
    documents: DataFrame, config: MixtureConfig, token_count: Column | None
) -> DataFrame:
    """Build the sampling plan from document keys and token counts, without carrying the text."""
    token_count = (
        regexp_count("text", lit(WORD_PATTERN)) + 1
        if token_count is None
        else token_count
    )
    rows = documents.select(
        *_sampling_unit_columns(),
        greatest(token_count.cast("long"), lit(1)).alias("n_tokens"),
    )
    token_aggs = (
        F.sum("n_tokens").alias("tokens"),
        F.max("n_tokens").alias("n_tokens"),
    )
    units = materialize(rows.groupBy("origin", "key").agg(*token_aggs))
    sources = materialize(units.groupBy("origin").agg(F.sum("tokens").alias("supply")))
    return _sample_units(
        units, materialize(compute_source_weights(sources, config)), config
    )


def _bisect_exponent(
    sources: DataFrame, num_sources: int, budget: int, config: MixtureConfig
) -> tuple[float, float]:
    """Return the smallest exponent within both the entropy and epoch limits, and its normalization constant.

    Both the entropy and the smallest source's epoch count decrease as the exponent increases.
    """

    def evaluate_exponents(exponents: list[float]) -> list:
        source_exponents = sources.select(
            "supply", explode(lit(exponents)).alias("exponent")
        )
        by_exponent = source_exponents.withColumn(
            "power", F.pow("supply", "exponent")
        ).groupBy("exponent")
        metrics = by_exponent.agg(
            expr("sum(power) AS total"),
            expr("ln(sum(power)) - sum(power * ln(power)) / sum(power) AS entropy"),
            expr(f"max(power / supply) * {budget} / sum(power) AS epochs"),
        )
        return sorted(metrics.collect())

    (best,) = evaluate_exponents([1.0])
    if best.epochs > config.most_epochs * (1 + 1e-12):
        raise ValueError(
            f"a budget of {budget} tokens takes over {config.most_epochs} epochs"
        )
    target = config.target_entropy
    if target is None:
        target = best.entropy + config.flattening * (log(num_sources) - best.entropy)
    low, num_intervals = 0.0, 2**_BISECTION_STEPS_PER_JOB
    for _ in range(_BISECTION_JOBS):
        step = (best.exponent - low) / num_intervals
        candidates = evaluate_exponents(
            [low + i * step for i in range(1, num_intervals)]
        )
        best = next(
            (
                mix
                for mix in candidates
                if mix.entropy <= target and mix.epochs <= config.most_epochs
            ),
            best,
        )
        low = best.exponent - step
    return best.exponent, best.total


def _sample_units(
    units: DataFrame, sources: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Return one row per sampled unit and epoch. Only blocks are sorted source-wide; documents are sorted per block."""
    source_sizes = sources.select("origin", "supply")
    units_with_block = lookup(units, source_sizes, ["origin"]).select(
        *units.columns, _block_number(config)
    )
    blocks = units_with_block.groupBy("origin", "block_number").agg(
        F.sum("tokens").alias("size")
    )

    block_epochs = materialize(
        lookup(blocks, sources, ["origin"])
        .selectExpr("*", "explode(sequence(0, CAST(budget / supply AS int))) AS epoch")
        .select("*", _block_sort_key(config))
    )
    # Split the running total by ranges of the sort key (turn), so even a huge source is summed by many tasks.
    cumulative_tokens = RunningTotal("read", "size", ["origin", "epoch"])
    sampled_blocks = materialize(
        running_totals(
            block_epochs.withColumn("block", shiftright("turn", 56)),
            ["turn", "block_number"],
            cumulative_tokens,
        )
        .selectExpr("*", "epoch * supply + read - size AS spent")
        .filter("spent < budget")
    )

    block_running_total = "sum(tokens) OVER (PARTITION BY origin, block_number, epoch ORDER BY place ROWS UNBOUNDED PRECEDING)"
    return (
        lookup(
            units_with_block,
            sampled_blocks,
            ["origin", "block_number"],
            how="inner",
            skewed=False,
        )
        .withColumn("place", _sample_sort_key(config))
        .selectExpr(
            "*", f"(spent + {block_running_total} - tokens / 2) / budget AS position"
        )
        .filter("position < 1")
    )


def _sampling_unit_columns() -> tuple[Column, Column]:
    """Return the join keys that identify a document. Wrapping the source in a struct makes the join null-safe."""
    return struct("source").alias("origin"), document_key()


def _block_number(config: MixtureConfig) -> Column:
    return expr(
        f"pmod(xxhash64({config.seed}, key), ceil(supply / {config.block_tokens})) AS block_number"
    )


def _block_sort_key(config: MixtureConfig) -> Column:
    """Return the sort key for a source's blocks within an epoch."""
    return expr(f"xxhash64({config.seed}, origin, epoch, block_number) AS turn")


def _sample_sort_key(config: MixtureConfig) -> Column:
    """Return the sort key for a source's samples: epoch, then block order, then random order within the block."""
    return struct(
        "epoch",
        _block_sort_key(config),
        "block_number",
        expr(f"xxhash64({config.seed}, epoch, key)"),
        "key",
    )
