"""Language identification with unigram models marginalised over segmentations.

Each language is modelled as a probability distribution over the pieces of a fixed public
vocabulary, fitted by expectation maximisation (Kudo, "Subword regularization", ACL 2018). A text's
likelihood is summed over all its segmentations. Pieces never span whitespace, so the likelihood
factorises over words and the forward algorithm runs once per distinct word in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sparkmart.functions.expressions import with_columns, named_columns
from sparkmart.llm.arrays import slice_by_bytes, get_list_offsets, release_memory
from sparkmart.llm.encoding import resolve_vocabulary_path
from sparkmart.llm.frames import collect_at_most, column, text_of
from sparkmart.llm.lattice import WORD_START, Lattice, PieceTrie, build_trie
from sparkmart.sources.scratch import staging
from sparkmart.sources.tables import create_small_dataframe

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_TEXT_BYTES = 16 << 20
_LATTICE_CELLS = 1 << 20
_TRAINING_WORD_BYTES = 256 << 10
# Smoothing weights for the mean distribution across languages and the uniform distribution.
_POOLED, _EVEN = 0.01, 0.001
# Prior odds of an unknown language relative to any single known language.
_UNKNOWN_PRIOR_ODDS = 1e-4


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``log_probs`` has shape (trie pieces, languages)."""

    languages: tuple[str, ...]
    trie: PieceTrie
    log_probs: np.ndarray


def load_vocabulary_pieces(name: str) -> list[bytes]:
    """Load a SentencePiece vocabulary, excluding byte, control and unknown pieces."""
    model = SentencePieceProcessor(model_file=resolve_vocabulary_path(name))
    return [
        model.id_to_piece(n).encode().replace("▁".encode(), WORD_START)
        for n in range(model.vocab_size())
        if not (model.is_byte(n) or model.is_control(n) or model.is_unknown(n))
    ]


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct lowercased words, plus the word and text index of each occurrence.

    Words without letters are excluded.
    """
    word_lists = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    words = word_lists.flatten().dictionary_encode()
    has_letter = pc.match_substring_regex(words.dictionary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    word_indices = words.indices.to_numpy()
    mask = has_letter[word_indices]
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), np.diff(get_list_offsets(word_lists))
    )
    index_map = np.cumsum(has_letter, dtype=np.int32) - 1
    return (
        words.dictionary.filter(has_letter),
        index_map[word_indices[mask]],
        text_indices[mask],
    )


def _count_words(batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"]):
            words, word_indices, text_indices = _words(batch["text"][chunk])
            pairs = pa.table(
                {
                    "label": batch["label"][chunk].take(text_indices),
                    "word": word_indices,
                }
            )
            counts = pairs.group_by(pairs.column_names, False).aggregate(
                [([], "count_all")]
            )
            columns = [counts["label"], words.take(counts["word"]), counts["count_all"]]
            yield from pa.table(columns, ["label", "word", "count"]).to_batches()


def _compute_expected_counts(
    batches, trie: Broadcast, log_probs: Broadcast
) -> Iterator[pa.RecordBatch]:
    expected_counts = np.zeros(log_probs.value.shape)
    for batch in batches:
        for label in batch["label"].unique().to_pylist():
            label_batch = batch.filter(pc.equal(batch["label"], label))
            model = log_probs.value[:, label].astype(np.float64)
            for chunk in slice_by_bytes(label_batch["word"], _TRAINING_WORD_BYTES):
                lattice = Lattice(label_batch["word"][chunk], PieceTrie(*trie.value))
                expected_counts[:, label] += lattice.expected_counts(
                    model, label_batch["count"][chunk].to_numpy()
                )
    cells = np.flatnonzero(expected_counts)
    yield pa.record_batch({"cell": cells, "expected": expected_counts.flat[cells]})


def _run_em_step(
    words_df: DataFrame, trie: Broadcast, log_probs: np.ndarray
) -> np.ndarray:
    """Run one EM iteration, collecting at most one value per (piece, label) to the driver."""
    log_probs_bc = words_df.sparkSession.sparkContext.broadcast(log_probs)
    e_step = partial(_compute_expected_counts, trie=trie, log_probs=log_probs_bc)
    expected_df = words_df.mapInArrow(e_step, "cell bigint, expected double")
    totals = (
        expected_df.groupBy("cell")
        .agg(*named_columns(expected="sum(expected)"))
        .toArrow()
    )
    log_probs_bc.destroy()
    counts = np.zeros(log_probs.shape)
    counts.flat[totals["cell"].to_numpy()] = totals["expected"].to_numpy()
    probs = counts / counts.sum(axis=0)
    smoothing = _POOLED * probs.mean(axis=1, keepdims=True) + _EVEN / len(probs)
    return np.log((1 - _POOLED - _EVEN) * probs + smoothing).astype(np.float32)


def _find_sample_cutoffs(
    hashes_df: DataFrame, sample_size: int
) -> list[tuple[str, int]]:
    """Return the largest of each language's ``sample_size`` smallest distinct hashes.

    Results are sorted by language. Hashes are uniformly distributed, so each language's count is
    used to prefilter a small set of candidates. Only those are ranked, so no single task has to
    process an entire language.
    """
    with staging(hashes_df.sparkSession) as stage:
        hashes_df = stage(hashes_df.distinct())
        counts = collect_at_most(
            hashes_df.groupBy("language").count(), MAX_LANGUAGES, "languages"
        )
        counts = create_small_dataframe(
            hashes_df.sparkSession, counts, "language string, count bigint"
        )
        is_candidate = f"(draw / pow(2, 64) + 0.5) * count <= {2 * sample_size + 100}"
        candidates_df = hashes_df.join(F.broadcast(counts), "language").filter(
            is_candidate
        )
        ranked_df = with_columns(
            candidates_df,
            place="row_number() OVER (PARTITION BY language ORDER BY draw)",
        )
        return sorted(
            ranked_df.filter(f"place <= {sample_size}")
            .groupBy("language")
            .max("draw")
            .collect()
        )


def fit_language_model(
    labelled_df: DataFrame,
    *,
    vocabulary: str = "piece_bpe_32k.model",
    texts_per_language: int = 1000,
    iterations: int = 3,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit piece probabilities for each label over a fixed vocabulary.

    Training uses a bounded sample: for each language, the ``texts_per_language`` distinct texts
    with the smallest hashes, each used once and untruncated. Rows with a null label or no letters
    are ignored; if no rows remain, the model has no languages. Raises ``InputValidationError`` if
    there are more than ``MAX_LANGUAGES`` labels.
    """
    spark = labelled_df.sparkSession
    text = text_of(text_column)
    valid_df = (
        labelled_df.select(column(label_column).cast("string"), text, F.xxhash64(text))
        .toDF("language", "text", "draw")
        .filter(F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}"))
    )
    cutoffs = _find_sample_cutoffs(
        valid_df.select("language", "draw"), texts_per_language
    )
    trie = build_trie(load_vocabulary_pieces(vocabulary))
    log_probs = np.full((trie.size, len(cutoffs)), -np.log(trie.size), np.float32)
    if not cutoffs:
        return LanguageModel((), trie, log_probs)

    label_rows = [(label, *cutoff) for label, cutoff in enumerate(cutoffs)]
    labels_df = create_small_dataframe(
        spark, label_rows, "label int, language string, last_draw bigint"
    )
    sample_df = valid_df.join(F.broadcast(labels_df), "language").filter(
        "draw <= last_draw"
    )
    texts_df = sample_df.select("label", "text").distinct()
    counts_df = texts_df.mapInArrow(
        _count_words, "label int, word string, count bigint"
    )
    trie_bc = spark.sparkContext.broadcast(tuple(trie))
    with staging(spark) as stage:
        words_df = stage(
            counts_df.groupBy("label", "word").agg(*named_columns(count="sum(count)"))
        )
        for _ in range(iterations):
            log_probs = _run_em_step(words_df, trie_bc, log_probs)
    trie_bc.destroy()
    return LanguageModel(tuple(language for language, _ in cutoffs), trie, log_probs)


def _compute_log_posteriors(
    texts: pa.Array, trie: PieceTrie, log_probs: np.ndarray
) -> np.ndarray:
    """Return log posteriors of shape (texts, languages), with ``-inf`` for texts without letters.

    Normalisation includes a uniform background model that represents unknown languages.
    """
    num_languages = log_probs.shape[1]
    words, word_indices, text_indices = _words(texts)
    if not len(words) or not num_languages:
        return np.full((len(texts), num_languages), -np.inf)
    models = np.insert(log_probs, num_languages, -np.log(len(log_probs)), axis=1)
    chunks = slice_by_bytes(words, _LATTICE_CELLS // num_languages)
    word_scores = np.concatenate(
        [Lattice(words[chunk], trie).log_likelihoods(models) for chunk in chunks]
    )
    text_scores = np.stack(
        [
            np.bincount(text_indices, scores[word_indices], len(texts))
            for scores in word_scores.T
        ],
        1,
    )
    text_scores[:, num_languages] += np.log(_UNKNOWN_PRIOR_ODDS)
    text_scores -= text_scores.max(axis=1, keepdims=True)
    text_scores -= np.logaddexp.reduce(text_scores, axis=1, keepdims=True)
    text_scores[np.bincount(text_indices, minlength=len(texts)) == 0] = -np.inf
    return text_scores[:, :num_languages]


def _predict_language(
    docs_df: DataFrame, model: LanguageModel, text_column: str
) -> Column:
    model_bc = docs_df.sparkSession.sparkContext.broadcast(
        (tuple(model.trie), model.log_probs)
    )
    labels = [UNDETERMINED, *model.languages]

    @F.arrow_udf("name string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        trie, log_probs = model_bc.value
        log_posteriors = np.full((len(texts), len(labels)), -np.inf)
        for chunk in slice_by_bytes(texts, _TEXT_BYTES):
            log_posteriors[chunk, 1:] = _compute_log_posteriors(
                texts[chunk], PieceTrie(*trie), log_probs
            )
            release_memory()
        predictions = [
            pa.array(labels).take(log_posteriors.argmax(axis=1)),
            np.exp(log_posteriors.max(axis=1)),
        ]
        return pa.StructArray.from_arrays(predictions, ["name", "score"])

    # Mark the UDF nondeterministic so filter pushdown does not evaluate it twice.
    return predict.asNondeterministic()(text_of(text_column))


def identify_language(
    docs_df: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add a ``language`` struct column with the most likely language's ``name`` and ``score``.

    Prediction uses only the text, without truncation. The score is the posterior probability under
    a uniform prior over languages, and is near 0 if the text matches none of them. Ties resolve to
    the first name in code point order. Null texts, texts without letters and models without
    languages yield ``und`` with score 0. Rows are scored independently, including duplicates.
    Empty input returns an empty result.
    """
    return docs_df.withColumn(
        "language", _predict_language(docs_df, model, text_column)
    )


def filter_by_language(
    docs_df: DataFrame,
    model: LanguageModel,
    *,
    languages: tuple[str, ...] | None = None,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows whose predicted language is in ``languages`` and scores at least ``min_score``.

    ``languages`` defaults to all of the model's languages. Rows are returned unchanged.
    """
    nested_df = docs_df.select(
        F.struct("*").alias("row"), column(text_column).alias("text")
    )
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    is_match = F.col("language.name").isin(allowed_languages) & (
        F.col("language.score") >= min_score
    )
    return identify_language(nested_df, model).filter(is_match).select("row.*")
