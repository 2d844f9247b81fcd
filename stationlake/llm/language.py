"""Language identification with segmentation-marginalised unigram models.

Each language is modelled as a distribution over the pieces of one fixed public vocabulary. A text's
likelihood is summed over all its segmentations using the forward algorithm, so no language is
favoured by a particular tokenization. Training runs expectation-maximisation over a table of word
counts (Kudo, "Subword regularization", 2018).

Only lowercased letters are used, since digits and symbols carry little language signal.

Any long text is far more likely under one language than the others, even if it is written in none
of them. The languages are therefore also compared with a background model that is uniform over all
pieces. It scores highest on gibberish and on languages not seen in training.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.draws import key_digest, uniform
from stationlake.functions.generators import evaluate_once
from stationlake.llm.arrays import (
    offsets_to_row_indices,
    sliced_udf,
    slice_column,
    struct_array,
)
from stationlake.llm.lattice import build_lattices
from stationlake.llm.rows import pack_rows, unpack_rows
from stationlake.llm.transducer import Transducer, compile_transducer
from stationlake.llm.vocabularies import read_pieces, get_tokenizer_path
from stationlake.llm.words import TokenizedTexts, split_words
from stationlake.sources.scratch import materialise, scratch_scope

UNDETERMINED = "und"
DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Fraction of each language's probability mass that is spread uniformly to cover unseen pieces.
_SMOOTHING = 0.01
# Prior odds that a text is in no known language. Kept low so a few rare words cannot dominate.
_UNKNOWN_PRIOR_ODDS = 1e-6
# Size limit for a single lattice, in bytes times languages.
_LATTICE_CELLS = 1 << 18
# Each distinct word is scored once per text slice, so larger slices than usual are more efficient.
_TEXT_BYTES = 6 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Log priors per language, and log probabilities per piece (row) and language (column)."""

    languages: list[str]
    vocabulary: Transducer
    log_priors: np.ndarray
    log_pieces: np.ndarray

    def word_log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return each word's log-likelihood per language, marginalised over its segmentations."""
        scores = np.zeros((len(words), len(self.languages)))
        max_bytes = _LATTICE_CELLS // len(self.languages)
        for rows, lattice in build_lattices(words, self.vocabulary, max_bytes):
            np.add.at(
                scores, rows, lattice.log_likelihoods(self.log_pieces[lattice.pieces])
            )
        return scores

    def predict(self, texts: pa.Array) -> pa.Array:
        """Predict the most likely language of each text.

        ``score`` is its posterior among the known languages, and ``known`` is the probability that
        the text is in any of them.
        """
        if not self.languages:
            undetermined = pa.repeat(UNDETERMINED, len(texts))
            zeros = np.zeros(len(texts))
            return struct_array(lang_pred=undetermined, score=zeros, known=zeros)
        words = _split_letter_words(texts)
        text_indices = offsets_to_row_indices(words.offsets)

        def sum_by_text(word_values: np.ndarray) -> np.ndarray:
            return np.bincount(text_indices, word_values[words.codes], len(texts))

        extended = self._beside_unknown()
        word_scores = extended.word_log_likelihoods(words.distinct).T
        logits = (
            np.column_stack([sum_by_text(row) for row in word_scores])
            + extended.log_priors
        )
        p_known = 1 - np.exp(logits[:, -1] - np.logaddexp.reduce(logits, axis=1))
        log_joint = logits[:, :-1]
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letter = (
            sum_by_text(np.asarray(pc.match_substring_regex(words.distinct, r"\pL")))
            > 0
        )
        best_indices = np.where(
            has_letter, log_joint.argmax(axis=1), len(self.languages)
        )
        labels = pa.array(extended.languages).take(best_indices)
        return struct_array(
            lang_pred=labels, score=posterior * has_letter, known=p_known * has_letter
        )

    def _beside_unknown(self) -> "LanguageModel":
        """Return a copy of this model with a uniform background language appended."""
        log_uniform = np.full(len(self.log_pieces), -np.log(len(self.log_pieces)))
        return replace(
            self,
            languages=[*self.languages, UNDETERMINED],
            log_priors=np.append(self.log_priors, np.log(_UNKNOWN_PRIOR_ODDS)),
            log_pieces=np.column_stack([self.log_pieces, log_uniform]),
        )


def train_language_model(
    labelled: DataFrame,
    vocabulary_path: str | None = None,
    sample_size: int = 5000,
    iterations: int = 3,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows where either is null.

    A language with more than ``sample_size`` documents is downsampled to about that many by hashing
    ``doc_id``. Its prior still uses the full count. If there are no labelled rows, the model has no
    languages.
    """
    pieces = read_pieces(vocabulary_path or get_tokenizer_path(DEFAULT_VOCABULARY))
    pieces = sorted({*pieces, *(bytes([byte]) for byte in range(256))})
    labelled = labelled.select("doc_id", "text", "lang").dropna(subset=["text", "lang"])
    language_counts = sorted(labelled.groupBy("lang").count().collect())
    doc_counts = np.array([count for _, count in language_counts], float)
    model = LanguageModel(
        languages=[language for language, _ in language_counts],
        vocabulary=compile_transducer(
            {piece: [piece_id] for piece_id, piece in enumerate(pieces)}
        ),
        log_priors=np.log(doc_counts / doc_counts.sum()),
        log_pieces=np.full((len(pieces), len(language_counts)), -np.log(len(pieces))),
    )
    if not language_counts:
        return model

    language_id = (F.array_position(F.lit(model.languages), F.col("lang")) - 1).cast(
        "int"
    )
    sample_fraction = F.lit((sample_size / doc_counts).tolist())[language_id]
    sample = labelled.filter(uniform(key_digest(["doc_id"], seed)) < sample_fraction)
    with scratch_scope():
        word_counts = materialise(
            sample.select("text", language_id.alias("language"))
            .mapInArrow(_count_words, "language long, word string, n long")
            .groupBy("language", "word")
            .agg(F.sum("n").alias("n"))
        )
        for _ in range(iterations):
            model = _run_em_step(model, word_counts)
    return model


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, based only on the full ``text``.

    A text that is null or has no letters gets ``und`` and 0, as does every text if the model has no
    languages. Ties are broken by language name. All rows are preserved, including duplicates, and
    empty input produces empty output. Existing columns with the same names are overwritten.
    """
    scored = _with_predictions(documents, model)
    return unpack_rows(
        scored, lang_pred=F.col("verdict.lang_pred"), score=F.col("verdict.score")
    )


def filter_by_language_confidence(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.6,
    min_known: float = 0.5,
) -> DataFrame:
    """Return the rows, unchanged, that :func:`identify_languages` scores at least ``min_score``.

    A row is also dropped if its probability of being in any known language is below ``min_known``.
    """
    prediction = F.col("verdict")
    is_confident = (prediction["score"] >= min_score) & (
        prediction["known"] >= min_known
    )
    scored = _with_predictions(documents, model)
    return unpack_rows(
        scored.filter(is_confident & (prediction["lang_pred"] != UNDETERMINED))
    )


def _with_predictions(documents: DataFrame, model: LanguageModel) -> DataFrame:
    predict = sliced_udf(
        model.predict, "lang_pred string, score double, known double", _TEXT_BYTES
    )
    return pack_rows(documents, verdict=evaluate_once(predict("text")))


def _split_letter_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts to match the vocabulary: lowercase letter runs, each prefixed by a space."""
    words = split_words(texts)
    lowercased = pc.utf8_replace_slice(pc.utf8_lower(words.distinct), 0, 0, " ")
    letters_only = pc.replace_substring_regex(lowercased, r" ?[^ \pL\pM]+", " ")
    encoded = pc.ascii_rtrim(letters_only, " ").dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy()[words.codes], words.offsets
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_column(batch["text"]):
            words = _split_letter_words(batch["text"][rows])
            language_ids = batch["language"][rows].to_numpy().astype(np.int64)
            keys = np.repeat(language_ids << 32, np.diff(words.offsets)) | words.codes
            keys, counts = np.unique(keys, return_counts=True)
            word_strings = words.distinct.take(keys & 0xFFFFFFFF)
            yield pa.record_batch(
                {"language": keys >> 32, "word": word_strings, "n": counts}
            )


def _run_em_step(model: LanguageModel, word_counts: DataFrame) -> LanguageModel:
    """Run one EM iteration. Each task emits at most one value per piece and language."""

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        expected_counts = np.zeros(model.log_pieces.shape)
        for batch in batches:
            for rows, lattice in build_lattices(
                batch["word"], model.vocabulary, _LATTICE_CELLS
            ):
                edges = batch.select(["language", "n"]).take(rows[lattice.words])
                cells = (lattice.pieces, edges["language"].to_numpy())
                posteriors = lattice.posteriors(model.log_pieces[cells])
                np.add.at(expected_counts, cells, posteriors * edges["n"].to_numpy())
        nonzero_cells = np.flatnonzero(expected_counts)
        yield pa.record_batch(
            {"cell": nonzero_cells, "uses": expected_counts.flat[nonzero_cells]}
        )

    partial_sums = word_counts.mapInArrow(
        compute_expected_counts, "cell long, uses double"
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(model.log_pieces.shape)
    counts.flat[sums["cell"].to_numpy()] = sums["uses"].to_numpy()
    probs = counts / np.maximum(counts.sum(axis=0), 1)
    return replace(
        model, log_pieces=np.log((1 - _SMOOTHING) * probs + _SMOOTHING / len(probs))
    )
