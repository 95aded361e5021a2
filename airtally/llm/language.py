"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

Each language is represented by a suffix automaton built from labelled text. A document is parsed
greedily into the longest substrings that occur in that text. Fewer, longer phrases give a shorter
code, and the language with the shortest code length is predicted.
"""

from collections.abc import Collection
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.llm.arrays import Ragged, to_struct_array
from airtally.llm.automaton import Segments, SuffixAutomaton
from airtally.llm.frames import apply_text_kernel, broadcast_model
from airtally.llm.words import NON_LETTER_FOLDING, SPACE, folded_bytes
from airtally.sources.tables import create_literal_df

UNDETERMINED = "und"
_LETTER = r"\p{L}"
_CHUNK_BYTES = 4 * 1024**2


class LanguageModel(NamedTuple):
    """One suffix automaton per language, sorted by language name."""

    automata: dict[str, SuffixAutomaton]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        langs = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.automata:
            has_letter = pc.match_substring_regex(texts.fill_null(""), _LETTER)
            is_scorable = has_letter.to_numpy(zero_copy_only=False)
            bits = self._code_lengths(texts)[:, is_scorable]
            weights = np.exp2(bits.min(axis=0) - bits)
            langs[is_scorable] = np.array(list(self.automata), object)[
                bits[:-1].argmin(axis=0)
            ]
            scores[is_scorable] = weights[:-1].max(axis=0) / weights.sum(axis=0)
        return to_struct_array(lang=pa.array(langs, pa.string()), score=scores)

    def _code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits: one row per language, then a raw-byte baseline row.

        Each phrase is encoded as a pointer into the labelled text or a literal byte. This
        normalises for the amount of labelled text, since more of it yields fewer phrases.
        """
        normalized = _normalize_texts(texts)
        segments = Segments.of(normalized)
        language_bits = (
            automaton.count_phrases(segments) * np.log2(automaton.length + 256)
            for automaton in self.automata.values()
        )
        return np.array([*language_bits, 8 * normalized.lengths])


def fit_languages(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    sample_docs: int = 256,
    sample_chars: int = 65_536,
    max_languages: int = 200,
) -> LanguageModel:
    """Fit a model on a bounded sample of each language's labelled documents.

    Up to ``sample_docs`` distinct texts per language are sampled by hash from the full input. Each
    contributes one passage, for a total of ``sample_chars`` characters and an automaton of about
    1.5 MB per language. To bound model size, more than ``max_languages`` labels raise an error.

    Rows with a null label or no letters in their text are ignored. Duplicates count once.
    """
    labelled = docs.select(
        docs[lang_col].cast("string").alias("lang"),
        docs[text_col].alias("text"),
        F.xxhash64(docs[text_col]).alias("draw"),
    ).where(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
    counts = (
        labelled.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .take(max_languages + 1)
    )
    if len(counts) > max_languages:
        raise ValueError(f"{lang_col} holds more than {max_languages} languages")
    if not counts:
        return LanguageModel({})

    counts_df = create_literal_df(
        docs.sparkSession, counts, {"lang": "string", "texts": "bigint"}
    )
    passage_chars = F.floor(sample_chars / F.least("texts", F.lit(sample_docs))).cast(
        "int"
    )
    start = (
        F.pmod(
            F.hash("draw"), F.greatest(F.length("text") - passage_chars + 1, F.lit(1))
        )
        + 1
    )
    sample_window = Window.partitionBy("lang").orderBy("draw")
    samples = (
        labelled.join(F.broadcast(counts_df), "lang")
        .where(F.pmod("draw", "texts") < 2 * sample_docs)
        .select(
            "lang",
            "draw",
            F.make_valid_utf8(F.substr("text", start, passage_chars)).alias("passage"),
        )
        .distinct()
        .withColumn("place", F.row_number().over(sample_window))
        .where(F.col("place") <= sample_docs)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list("passage")))
    )
    return LanguageModel(
        {
            lang: SuffixAutomaton.of(
                _normalize_texts(pa.array(passages)).values.tobytes()
            )
            for lang, passages in sorted(samples.collect())
        }
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``language``, a struct of the predicted ``lang`` and its ``score``, without a shuffle.

    The score is the predicted language's share of 2 ** -code length, from 0 to 1. The total
    includes a raw-byte baseline, so text that no language compresses, such as text in an unknown
    script, scores near 0.

    Prediction uses only the text, without truncation. Ties resolve to the first language by name.
    The result is ``und`` with score 0 if the text is null or has no letters, or the model is empty.
    Duplicate rows get the same prediction, empty input gives an empty result, and an existing
    ``language`` column is replaced.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    language = apply_text_kernel(
        lambda texts: model_broadcast.value.predict(texts),
        F.make_valid_utf8(docs[text_col]),
        "lang string, score double",
        _CHUNK_BYTES,
    )
    return docs.withColumn("language", language)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    min_score: float = 0.65,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Filter to rows predicted to be in ``languages`` with a score of at least ``min_score``.

    Rows are returned unchanged. ``languages`` defaults to all languages in the model. Rows
    classified as ``und`` are always dropped.
    """
    allowed_langs = pa.array(
        set(model.automata if languages is None else languages), pa.string()
    )
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def passes_filter(texts: pa.Array) -> pa.Array:
        lang, score = model_broadcast.value.predict(texts).flatten()
        meets_threshold = pc.and_(
            pc.greater(score, 0), pc.greater_equal(score, min_score)
        )
        return pc.and_(pc.is_in(lang, allowed_langs), meets_threshold)

    text = F.make_valid_utf8(docs[text_col])
    return docs.where(apply_text_kernel(passes_filter, text, "boolean", _CHUNK_BYTES))


def _normalize_texts(texts: pa.Array) -> Ragged:
    """Return lowercase words, each followed by one space, without ASCII digits or punctuation."""
    folded = folded_bytes(pc.utf8_lower(texts), NON_LETTER_FOLDING)
    is_letter = folded.values != SPACE
    return folded.where(is_letter | np.roll(is_letter, 1))
