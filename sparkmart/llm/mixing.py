"""Mix sources to target weights in fixed-length blocks of words, using only SQL functions.

Each source's documents are concatenated in pseudorandom order and split into numbered blocks. Each
output shard samples how many blocks it takes from each source. A source's blocks are sampled
through a pseudorandom permutation of its block ids, reshuffled every epoch, so no block repeats
until all have been used. The sampled ids are then joined to the blocks. These steps use only ids
and offsets; the text is joined once, at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.expressions import with_columns, named_columns
from sparkmart.llm.frames import (
    collect_at_most,
    column,
    row_key,
    get_shuffle_partitions,
    text_of,
    with_offsets,
)
from sparkmart.sources.scratch import stage
from sparkmart.sources.tables import create_small_dataframe

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

MAX_SOURCES = 100_000

_SPACE = r"\x20\x09-\x0D"
_WORD = f"[^{_SPACE}]+"
_WORD_WITH_WHITESPACE = f"(?:^[{_SPACE}]++)?{_WORD}[{_SPACE}]*"
_SHUFFLE_ROUNDS = 64
_SLOTS_PER_TASK = 1 << 20
_QUOTA_SCHEMA = """source string, source_no int, source_size bigint, target double, words bigint,
            first_ticket bigint, draws bigint"""


def allocate_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: Fraction,
    max_epochs: float,
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a source's ``max_epochs``."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    shares = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_weight = sum(shares.values())
    for source in sorted(shares, key=lambda source: sizes[source] / shares[source]):
        cap = Fraction(max_epochs) * sizes[source]
        targets[source] = min(total * shares[source] / remaining_weight, cap)
        total -= targets[source]
        remaining_weight -= shares[source]
    return targets


def permute_index(index: str, size: str, key: str) -> str:
    """Return SQL for a keyed pseudorandom permutation of ``0 .. size - 1``, for any size.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway, CRYPTO 2012.
    """
    partner = f"pmod(shiftrightunsigned(xxhash64({key}, swap), 1) - place, {size})"
    return f"""aggregate(sequence(1, {_SHUFFLE_ROUNDS}), bigint({index}), (place, swap) ->
        if(xxhash64({key}, swap, greatest(place, {partner})) < 0, {partner}, place))"""


def _compute_quotas(
    sizes: Mapping[Source, int], targets: Mapping, block_words: int
) -> list[tuple]:
    """Build ``_QUOTA_SCHEMA`` rows, giving each source one ticket number per block it supplies."""
    rows, ticket_offset = [], 0
    for source_no, (source, size) in enumerate(sizes.items()):
        target_words = round(targets[source])
        epochs, remainder = divmod(target_words, max(size, 1))
        num_blocks = epochs * -(-size // block_words) + -(-remainder // block_words)
        rows.append(
            (
                source,
                source_no,
                size,
                float(targets[source]),
                target_words,
                ticket_offset,
                num_blocks,
            )
        )
        ticket_offset += num_blocks
    return rows


def _sample_source_counts(quotas: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Sample the number of slots that each ``source_no`` fills in each ``shard``.

    Each slot samples a ticket number without replacement. The counts are therefore multinomial
    conditional on the source totals, and no source can exceed its target or its cap.
    """
    spark = quotas.sparkSession
    num_sources, num_slots = quotas.selectExpr(
        "count(*)", "coalesce(sum(draws), 0)"
    ).first()
    bin_size = num_slots // max(num_sources, 1) + 1
    bins_expr = f"sequence(first_ticket div {bin_size}, (first_ticket + draws - 1) div {bin_size})"
    source_bins = quotas.filter("draws > 0").selectExpr(
        "*", f"explode({bins_expr}) AS ticket_run"
    )
    num_partitions = max(
        num_slots // _SLOTS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    ticket_expr = permute_index("id", f"{num_slots}L", f"{seed}, 'ticket'")
    # Wrap the permutation in a generator so it is evaluated once rather than at every reference.
    sampled = spark.range(num_slots, numPartitions=num_partitions).selectExpr(
        f"id div {shard_blocks} AS shard", f"explode(array({ticket_expr})) AS ticket"
    )
    return (
        with_columns(sampled, ticket_run=f"ticket div {bin_size}")
        .join(F.broadcast(source_bins), "ticket_run")
        .filter("ticket >= first_ticket AND ticket < first_ticket + draws")
        .groupBy("shard", "source_no")
        .count()
    )


def _assign_blocks_to_slots(
    counts: DataFrame, quotas: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Assign each ``slot`` a ``block``, an ``epoch`` and a ``stop`` word offset in its source."""
    offset_template = (
        "sum(count) OVER (PARTITION BY {} ORDER BY {} ROWS UNBOUNDED PRECEDING) - count"
    )
    source_offsets = with_columns(
        counts, first_draw=offset_template.format("source_no", "shard")
    )
    slot_offsets = with_columns(
        source_offsets.repartition(get_shuffle_partitions(counts), "shard"),
        first_slot=offset_template.format("shard", "source_no"),
        shard_size="sum(count) OVER (PARTITION BY shard)",
    )
    samples = with_columns(
        slot_offsets.join(F.broadcast(quotas), "source_no"),
        full_blocks=f"source_size div {block_words}",
        blocks=f"(source_size + {block_words - 1}) div {block_words}",
    ).selectExpr(
        "*", "posexplode(sequence(first_draw, first_draw + count - 1)) AS (nth, draw)"
    )
    permuted_block = permute_index(
        "turn", "full_blocks", f"{seed}, 'block', source, epoch"
    )
    assignments = with_columns(
        samples, epoch="draw div blocks", turn="draw % blocks"
    ).selectExpr(
        "shard",
        "source_no",
        "epoch",
        f"{permute_index('first_slot + nth', 'shard_size', f'{seed}, shard')} AS slot",
        f"least({block_words}, words - epoch * source_size - turn * {block_words}) AS wanted",
        f"explode(array(if(turn < full_blocks, {permuted_block}, turn))) AS block",
    )
    return with_columns(assignments, stop=f"block * {block_words} + wanted")


@dataclass(frozen=True)
class Mix:
    """A sampled mix of sources.

    Each row of ``spans`` maps ``n_words`` words of ``doc_id``, starting at ``first_word``, to word
    offset ``at`` of the block identified by ``shard`` and ``slot``. All indices are zero-based.
    """

    spans: DataFrame
    _placed: DataFrame
    _texts: DataFrame
    _text_column: str

    def usage(self) -> DataFrame:
        """Return each input row's ``size``, source size and ``target``, and words ``taken``."""
        sampled_words = self.spans.groupBy("source_no", "start", "size").agg(
            *named_columns(taken="sum(n_words)")
        )
        empty_docs = with_columns(self._placed.filter("size = 0"), taken="0L")
        nonempty_docs = self._placed.filter("size > 0").join(
            sampled_words, ["source_no", "start", "size"], "left"
        )
        return nonempty_docs.unionByName(empty_docs).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def _with_texts(self, spans: DataFrame, *fields: str) -> DataFrame:
        """Return each span's ``fields``, input ``row`` and ``text``, splitting each text once."""
        span = F.struct("first_word", "n_words", "size", *fields)
        spans_by_key = spans.groupBy("key").agg(F.collect_list(span).alias("spans"))
        joined = self._texts.join(spans_by_key, "key").dropDuplicates(["key"])
        words = F.regexp_extract_all("row.text", F.lit(_WORD_WITH_WHITESPACE), 0)
        has_partial_span = F.expr("exists(spans, span -> span.n_words < span.size)")
        with_words = joined.select(
            "*", F.explode(F.array(F.when(has_partial_span, words))).alias("words")
        )
        span_texts_expr = """inline(transform(spans, span -> struct(span, if(
            span.n_words = span.size,
            row.text,
            array_join(slice(words, int(span.first_word + 1), int(span.n_words)), '')) AS text)))"""
        return with_words.selectExpr(
            "row.others AS row", f"{span_texts_expr} AS (span, text)"
        ).select("span.*", "row", "text")

    def blocks(self) -> DataFrame:
        """Return training blocks: ``shard``, ``slot``, ``source``, ``n_words`` and ``parts``.

        ``parts`` holds the ``doc_id`` and ``text`` of the documents in the block, in order.
        """
        parts = self._with_texts(self.spans, "shard", "slot", "source", "at", "doc_id")
        sorted_parts = "sort_array(collect_list(struct(at, doc_id, text)))"
        return parts.groupBy("shard", "slot", "source").agg(
            *named_columns(n_words="sum(n_words)", parts=sorted_parts)
        )

    def documents(self) -> DataFrame:
        """Return exactly the sampled words as rows with the input schema.

        A document sampled in full within an epoch yields one unchanged row. A partially sampled
        document yields one row per span, containing only that span's text.
        """
        words_per_epoch = "sum(n_words) OVER (PARTITION BY key, start, epoch)"
        spans = with_columns(self.spans, whole=f"{words_per_epoch} = size").filter(
            "NOT whole OR first_word = 0"
        )
        parts = self._with_texts(
            with_columns(spans, n_words="if(whole, size, n_words)")
        )
        names = parts.schema["row"].dataType.names
        columns = {name: F.col("row")[name] for name in names} | {
            self._text_column: F.col("text")
        }
        return parts.select(*(value.alias(name) for name, value in columns.items()))


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    total_share: float = 1,
    max_epochs: float = 2,
    block_words: int = 2048,
    shard_blocks: int = 4096,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> Mix:
    """Sample ``total_share`` times the corpus word count, splitting words on ASCII whitespace.

    ``weights`` maps sources to weights, or is a callable that builds that mapping from the sources
    in code point order, nulls last. Null is a regular source, and sources without a weight are not
    sampled. More than ``MAX_SOURCES`` sources raises an error. Each source meets its target to the
    nearest word: only the last block of an epoch and the last block sampled can be short.

    Null or empty texts have no words and are never sampled; long texts span multiple blocks.
    Duplicate rows and rows with a null id count as separate documents. Empty input yields an empty
    mix. The result is deterministic for a given input and ``seed``, regardless of partitioning.
    """
    if min(block_words, shard_blocks) < 1 or min(total_share, max_epochs) < 0:
        raise ValueError(
            "blocks and shards must hold something, and shares must not be negative"
        )
    key = row_key(id_column, source_column, text_column).alias("key")
    text = text_of(text_column)
    doc_sizes = stage(
        docs.select(
            key,
            column(id_column).alias("doc_id"),
            column(source_column).cast("string").alias("source"),
            F.regexp_count(text, F.lit(_WORD)).cast("bigint").alias("size"),
        )
    )
    source_rows = collect_at_most(
        doc_sizes.groupBy("source").sum("size"), MAX_SOURCES, "sources"
    )
    sizes = dict(sorted(source_rows, key=lambda row: (row.source is None, row.source)))
    weights = weights(list(sizes)) if callable(weights) else weights
    total = Fraction(total_share) * sum(sizes.values())
    quota_rows = _compute_quotas(
        sizes, allocate_capped_targets(sizes, weights, total, max_epochs), block_words
    )
    quotas = create_small_dataframe(docs.sparkSession, quota_rows, _QUOTA_SCHEMA)

    source_lookup = quotas.selectExpr(
        "source AS known", "source_no", "source_size", "target"
    )
    doc_offsets = with_offsets(
        doc_sizes.join(F.broadcast(source_lookup), F.expr("source <=> known")).drop(
            "known"
        ),
        "start",
        group="source_no",
        amount=F.col("size"),
        order_hash=F.xxhash64(F.lit(seed), "key"),
        ties=F.col("key"),
    )
    doc_offsets = stage(doc_offsets)
    block_range = (
        f"sequence(start div {block_words}, (start + size - 1) div {block_words})"
    )
    blocks = doc_offsets.filter("size > 0").selectExpr(
        "*", f"explode({block_range}) AS block"
    )

    counts = _sample_source_counts(quotas, shard_blocks, seed)
    sampled = blocks.join(
        _assign_blocks_to_slots(counts, quotas, block_words, seed),
        ["source_no", "block"],
    )
    span_start = f"greatest(start, block * {block_words})"
    spans = sampled.select(
        *("shard", "slot", "source", "epoch", "block", "doc_id"),
        *named_columns(
            at=f"{span_start} % {block_words}",
            first_word=f"{span_start} - start",
            n_words=f"least(start + size, stop) - {span_start}",
        ),
        *("key", "source_no", "start", "size"),
    )
    passthrough = {name: column(name) for name in docs.columns} | {
        text_column: F.lit("")
    }
    passthrough = F.struct(*(value.alias(name) for name, value in passthrough.items()))
    row = F.struct(text.alias("text"), passthrough.alias("others"))
    return Mix(
        spans.filter("n_words > 0"),
        doc_offsets,
        docs.select(key, row.alias("row")),
        text_column,
    )
