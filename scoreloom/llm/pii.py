"""Weakly supervised PII detection using native Spark expressions.

Regex, gazetteer and context labelers vote on every candidate span, and Spark counts each vote
pattern across the corpus. Expectation-maximisation estimates labeler accuracies from this small
aggregate, giving each pattern a soft label. A logistic span classifier is trained on those labels
and compiled to a column expression, so inference is a single pass with no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    exp,
    inline_outer,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from scoreloom.llm.columns import bind_once, prefix_sums, text_or_empty
from scoreloom.llm.odds import logit, sigmoid
from scoreloom.llm.pii_kinds import NON_PII_CUES, FILLER_WORDS, KINDS, PiiKind, any_of
from scoreloom.llm.spans import redact
from scoreloom.llm.weak_labels import estimate_accuracies, fit_logistic

LABELERS = ("form", "check", "gazetteer", "context")
# Classifier features in addition to a span's kind and labeler votes.
CONTEXT_FEATURES = ("is_field_value", "starts_sentence", "ends_clause", "is_embedded")
HIGH_CONFIDENCE_KINDS = tuple(kind.name for kind in KINDS if kind.decisive)

# Prior probability that a candidate is PII when all labelers abstain.
BASE_RATE = 0.2

_CONTEXT_CHARS = 48
# Fraction of the training weight with one labeler masked, so the context features learn to compensate for it.
_DROPOUT = 0.2


@dataclass(frozen=True)
class PiiModel:
    """Estimated labeler `accuracies` and classifier `weights`, keyed by labeler, context feature and PII kind."""

    kinds: Sequence[PiiKind]
    accuracies: dict[str, float]
    weights: dict[str, float]

    def spans(self, text: Column | str = "text", threshold: float = 0.5) -> Column:
        """Return the PII spans in the full text as `(kind, start, end, probability)`, sorted by start and then kind.

        Matches that pass a decisive validation check have probability 1. If the classifier accepts one that
        fails it, such as a mistyped card number, its kind is prefixed with `possible_`. Null text has no spans.
        """
        kind_names = lit([kind.name for kind in self.kinds])
        unverified_names = lit(
            [
                f"possible_{kind.name}" if kind.decisive else kind.name
                for kind in self.kinds
            ]
        )
        biases = lit([self.weights[kind.name] for kind in self.kinds])

        def score_span(span: Column) -> Column:
            log_odds = sum(
                (
                    self.weights[name] * span[name]
                    for name in (*LABELERS, *CONTEXT_FEATURES)
                ),
                biases[span.kind],
            )
            return struct(
                when(span.certain, kind_names)
                .otherwise(unverified_names)[span.kind]
                .alias("kind"),
                span.start.alias("start"),
                span.end.alias("end"),
                when(span.certain, 1.0)
                .otherwise(1 / (1 + exp(-log_odds)))
                .alias("probability"),
            )

        scored_spans = transform(
            sort_array(find_candidate_spans(text, self.kinds)), score_span
        )
        return F.filter(scored_spans, lambda span: span.probability >= threshold)


def train_pii(
    docs: DataFrame, text_col: str = "text", kinds: Sequence[PiiKind] = KINDS
) -> PiiModel:
    """Train a PII model on the votes for all candidate spans. With no candidates, labelers keep their prior accuracies.

    Collects only one row per combination of kind, votes and context features: fewer than 1,000 per kind.
    """
    spans_df = docs.select(inline_outer(find_candidate_spans(text_col, kinds))).dropna()
    pattern_counts_df = spans_df.groupBy(
        "kind", "certain", *LABELERS, *CONTEXT_FEATURES
    ).count()
    patterns = np.array(sorted(pattern_counts_df.collect()), float).reshape(
        -1, len(pattern_counts_df.columns)
    )
    kind_idx = patterns[:, 0].astype(int)
    is_verified = patterns[:, 1] > 0
    counts = patterns[:, -1]
    votes = patterns[:, 2 : 2 + len(LABELERS)]

    accuracies = estimate_accuracies(votes, counts, is_verified)
    prior_weights = np.concatenate(
        [
            logit(accuracies),
            np.zeros(len(CONTEXT_FEATURES)),
            np.full(len(kinds), logit(BASE_RATE)),
        ]
    )
    features = np.hstack([patterns[:, 2:-1], np.eye(len(kinds))[kind_idx]])[
        ~is_verified
    ]
    dropout_variants = [
        features,
        *(
            features * (np.arange(len(prior_weights)) != masked_idx)
            for masked_idx in range(len(LABELERS))
        ),
    ]
    variant_weights = [1 - _DROPOUT, *[_DROPOUT / len(LABELERS)] * len(LABELERS)]
    soft_labels = np.tile(sigmoid(features @ prior_weights), len(dropout_variants))
    weights = fit_logistic(
        np.vstack(dropout_variants),
        soft_labels,
        np.outer(variant_weights, counts[~is_verified]).ravel(),
        prior_weights,
    )
    feature_names = (*LABELERS, *CONTEXT_FEATURES, *(kind.name for kind in kinds))
    return PiiModel(
        kinds,
        dict(zip(LABELERS, accuracies.tolist())),
        dict(zip(feature_names, weights.tolist())),
    )


def find_pii(docs: DataFrame, model: PiiModel, text_col: str = "text") -> DataFrame:
    """Add or replace the `pii` column with the spans detected in each full text. Null and empty texts have no spans.

    All rows and other columns are preserved, including duplicate rows. Empty input gives empty output.
    """
    return docs.withColumn("pii", model.spans(text_col))


def redact_pii(docs: DataFrame, model: PiiModel, text_col: str = "text") -> DataFrame:
    """Replace each PII span with a placeholder such as `<EMAIL>`. Null text stays null."""
    return docs.withColumn(text_col, redact(col(text_col), model.spans(text_col)))


def find_candidate_spans(
    text: Column | str, kinds: Sequence[PiiKind] = KINDS
) -> Column:
    """Return all candidate spans in a text as structs of `start`, `kind` index, `end`, `certain`, votes and context features."""
    text, candidates_by_prefilter = text_or_empty(text), {}
    for kind_idx, kind in enumerate(kinds):
        candidates_by_prefilter.setdefault(kind.needs, []).append(
            _find_candidates_for_kind(text, kind, kind_idx)
        )
    groups = (
        when(text.rlike(prefilter), concat(*candidates)).otherwise(array())
        for prefilter, candidates in candidates_by_prefilter.items()
    )
    return concat(*groups)


def _find_candidates_for_kind(text: Column, kind: PiiKind, kind_idx: int) -> Column:
    """Return one kind's candidate spans. Spark does not report match offsets, so they are derived from match and gap lengths."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            matches, lambda match, idx: length(gaps[idx]) + length(match)
        )

        def build_span(end_offsets: Column, match: Column, idx: Column) -> Column:
            left_context = right(gaps[idx], lit(_CONTEXT_CHARS))
            right_context = left(gaps[idx + 1], lit(2))
            return struct(
                (end_offsets[idx + 1] - length(match)).alias("start"),
                lit(kind_idx).alias("kind"),
                end_offsets[idx + 1].alias("end"),
                (kind.check(match) if kind.decisive else lit(False)).alias("certain"),
                *(
                    vote.alias(name)
                    for name, vote in zip(
                        LABELERS, _labeler_votes(kind, match, left_context)
                    )
                ),
                *(
                    feature.cast("int").alias(name)
                    for name, feature in zip(
                        CONTEXT_FEATURES, _context_features(left_context, right_context)
                    )
                ),
            )

        return bind_once(
            prefix_sums(segment_lengths),
            lambda end_offsets: transform(
                matches, lambda m, i: build_span(end_offsets, m, i)
            ),
        )

    def build_spans_if_matched(matches: Column) -> Column:
        spans = bind_once(
            split(text, kind.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return bind_once(
        regexp_extract_all(text, lit(kind.pattern), 0), build_spans_if_matched
    )


def _labeler_votes(kind: PiiKind, match: Column, left_context: Column) -> list[Column]:
    def matches_pattern(column: Column, pattern: str | None) -> Column:
        return column.rlike(pattern).cast("int") if pattern else lit(0)

    def follows_cue(cues: str) -> Column:
        separator = r"[^\p{L}0-9]"
        return matches_pattern(
            left_context,
            rf"(?iu)(?<!\p{{L}}){any_of(cues)}(?:{separator}+{any_of(FILLER_WORDS)}){{0,3}}{separator}{{0,4}}\z",
        )

    lowercase_match = lower(match)
    return [
        matches_pattern(match, kind.form and rf"\A(?:{kind.form})\z"),
        2 * kind.check(match).cast("int") - 1 if kind.check else lit(0),
        when(matches_pattern(lowercase_match, kind.harmless) > 0, -1).otherwise(
            matches_pattern(lowercase_match, kind.listed)
        ),
        follows_cue(kind.cues) - follows_cue(NON_PII_CUES),
    ]


def _context_features(left_context: Column, right_context: Column) -> list[Column]:
    return [
        left_context.rlike(r"""[:=]\x20*["']?\z"""),
        left_context.rlike(r"(?:\A|\n|[.!?]\x20)\z"),
        right_context.rlike(r"\A(?:\z|\n|[.,;](?:\s|\z))"),
        left_context.rlike(r"[\w/#]\z") | right_context.rlike(r"\A[\w/]"),
    ]
