"""PII detection by weak supervision, using only native Spark expressions.

Patterns generate candidate spans. Regex, gazetteer and context labelers vote on each. Their
reliabilities are estimated from the whole corpus, and a span classifier trained on their
combined votes makes the final prediction. Texts are read once and never shuffled.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    greatest,
    inline,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from tillhouse.llm.columns import hash_bits, let, prefix_scan
from tillhouse.llm.pii_kinds import (
    NON_PII_CUES,
    PII_KINDS,
    PiiKind,
    build_alternation_pattern,
)
from tillhouse.llm.spans import find_matches, redact, sort_spans
from tillhouse.llm.weak_supervision import (
    ABSTAIN,
    FEATURE_BITS,
    NO,
    YES,
    Classifier,
    Reliability,
    fit_classifier,
)
from tillhouse.session import materialize

CONTEXT_CHARACTERS = 32

# Prior reliability of each labeler, before fitting to the corpus.
PRIOR_RELIABILITIES = {
    "form": Reliability(sensitivity=0.95, specificity=0.6),
    "check": Reliability(sensitivity=0.995, specificity=0.9),
    "gazetteer": Reliability(sensitivity=0.85, specificity=0.9),
    "context": Reliability(sensitivity=0.95, specificity=0.95),
    "border": Reliability(sensitivity=0.95, specificity=0.75),
}
# Labelers based on word lists, for which the classifier's features can substitute.
_LEXICAL_LABELERS = ("gazetteer", "context")


def _encode_vote(vote: Column) -> Column:
    return coalesce(vote.cast("int") * (YES - NO) + NO, lit(ABSTAIN))


def _apply_labelers(kind: PiiKind, match: Column) -> dict[str, Column]:
    """Return each labeler's vote on a candidate: true, false or null (abstain)."""
    value = match["value"]
    before = match["before"]
    after = match["after"]
    abstain = lit(None).cast("boolean")

    def is_preceded_by(cues: str) -> Column:
        return lower(before).rlike(
            rf"(?<!\p{{L}}){build_alternation_pattern(cues)}(?!\p{{L}})"
        )

    is_inside_word = before.rlike(r"[\p{L}\p{N}][_-]?\z") | after.rlike(
        r"^[_-]?[\p{L}\p{N}]"
    )
    return {
        "form": value.rlike(kind.usual_form) if kind.usual_form else abstain,
        "check": kind.check(value) if kind.check else abstain,
        "gazetteer": value.rlike(kind.gazetteer) if kind.gazetteer else abstain,
        "context": when(is_preceded_by(kind.cues), True).when(
            is_preceded_by(NON_PII_CUES), False
        ),
        "border": when(is_inside_word, False),
    }


def _extract_features(kind: PiiKind, match: Column) -> Column:
    """Return hashed features for a candidate's shape, prefix, suffix and adjacent words."""
    value = match["value"]
    features = {
        "shape": regexp_replace(regexp_replace(value, r"\p{L}+", "a"), "[0-9]", "9"),
        "head": regexp_extract(value, r"^(?:\p{L}+|.{1,2})", 0),
        "tail": regexp_extract(substring(value, -24, 24), r"\p{L}+$", 0),
        "previous": regexp_extract(lower(match["before"]), r"(\p{L}+)\P{L}*$", 1),
        "next": regexp_extract(lower(match["after"]), r"\p{L}+", 0),
    }
    buckets = (
        hash_bits(FEATURE_BITS, lit(f"{kind.name} {k}"), v) for k, v in features.items()
    )
    return array(*buckets).cast("array<int>")


def _extract_candidates(text: Column, kinds: Sequence[PiiKind]) -> Column:
    """Extract all candidates with their votes and features, sorted by start, then longest first."""

    def extract_kind(kind_idx: int, kind: PiiKind) -> Column:
        def build_candidate(match: Column) -> Column:
            votes = _apply_labelers(kind, match)
            return struct(
                match["start"].alias("start"),
                (-match["end"]).alias("longest_first"),
                match["end"].alias("end"),
                lit(kind_idx).alias("kind"),
                array(
                    *(_encode_vote(votes[name]) for name in PRIOR_RELIABILITIES)
                ).alias("votes"),
                _extract_features(kind, match).alias("features"),
            )

        return transform(
            find_matches(text, kind.pattern, CONTEXT_CHARACTERS), build_candidate
        )

    return sort_array(
        concat(*(extract_kind(idx, kind) for idx, kind in enumerate(kinds)))
    )


class PiiModel(NamedTuple):
    """The PII `kinds` to detect, and a `classifier` with one label model per kind."""

    kinds: Sequence[PiiKind]
    classifier: Classifier
    min_score: float

    def accept(self, candidates: Column) -> Column:
        """Drop failed checks, then keep `certain` spans and non-nested ones meeting `min_score`."""
        kind_names = lit([kind.name for kind in self.kinds])
        certain_flags = lit([kind.certain for kind in self.kinds])
        check_idx = list(PRIOR_RELIABILITIES).index("check")

        def score_span(candidate: Column) -> Column:
            return struct(
                get(kind_names, candidate["kind"]).alias("kind"),
                candidate["start"].alias("start"),
                candidate["end"].alias("end"),
                get(certain_flags, candidate["kind"]).alias("certain"),
                self.classifier.score(candidate).alias("score"),
            )

        def drop_nested_spans(spans: Column) -> Column:
            def filter_by_max_end(max_ends: Column) -> Column:
                return F.filter(
                    spans,
                    lambda s, i: s["certain"]
                    | (i == 0)
                    | (s["end"] > get(max_ends, i - 1)),
                )

            return let(prefix_scan(spans["end"], greatest), filter_by_max_end)

        scored = transform(
            F.filter(candidates, lambda c: c["votes"][check_idx] != NO), score_span
        )
        accepted = F.filter(
            scored, lambda s: s["certain"] | (s["score"] >= self.min_score)
        )
        return let(accepted, drop_nested_spans)

    def spans(self, text: Column) -> Column:
        """Return the PII spans detected in `text`, sorted by start offset."""
        return self.accept(_extract_candidates(text, self.kinds))


class PiiFindings(NamedTuple):
    """Detection results: `documents`, with one row per input row, and the fitted `model`."""

    documents: DataFrame
    model: PiiModel


def find_pii(
    docs: DataFrame, kinds: Sequence[PiiKind] = PII_KINDS, min_score: float = 0.5
) -> PiiFindings:
    """Fit a PII model to the corpus and return it with each row's `doc_id` and `spans`.

    A span has a `kind`, `start`, `end` and `score`, and is `certain` if it is accepted regardless
    of score. Spans are sorted in the order of `kinds`, then by start offset.

    Null and empty texts have no spans, and long texts are never truncated. Every row gets a result
    and contributes to the fit, including duplicates and rows with a null ID. Empty input yields
    no rows and a model with the prior reliabilities.
    """
    candidates = docs.select(
        "doc_id", _extract_candidates(col("text"), kinds).alias("candidates")
    )
    candidates = materialize(candidates, "pii-candidates")
    group_key = struct("kind", "votes", "features").alias("candidate")
    examples = candidates.select(inline("candidates")).groupBy(group_key).count()
    classifier = fit_classifier(
        materialize(examples, "pii-examples"),
        len(kinds),
        list(PRIOR_RELIABILITIES.values()),
        lexical=[list(PRIOR_RELIABILITIES).index(name) for name in _LEXICAL_LABELERS],
    )
    model = PiiModel(kinds, classifier, min_score)
    spans = sort_spans(
        model.accept(col("candidates")), [k.name for k in kinds], by_kind=True
    )
    return PiiFindings(candidates.select("doc_id", spans.alias("spans")), model)


def redact_pii(
    docs: DataFrame, model: PiiModel, placeholder: str = "[PERSONAL]"
) -> DataFrame:
    """Replace PII in `text` with the placeholder, preserving all rows and other columns."""
    text = col("text")
    return docs.withColumn(
        "text", let(model.spans(text), lambda s: redact(text, s, placeholder))
    )
