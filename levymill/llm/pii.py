"""PII detection and redaction using only built-in Spark functions.

High-recall patterns generate overlapping candidate spans. Boosted trees score each on its format
and context, the score is calibrated on held-out examples, and a per-kind threshold selects the
spans to redact. Spans matched by the strict base rules are always selected. The model is embedded
in the plan as a literal and every step is row-local, so no shuffle is needed.
"""

import codecs
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levymill.errors import InputError
from levymill.llm.arrays import typed_literal, let, prefix_scan
from levymill.llm.boosting import BoostedTrees, fit_calibration, fit_trees, sigmoid
from levymill.llm.documents import unique_column_name, sanitize_text
from levymill.llm.pii_candidates import KINDS, find_candidate_spans, features

MAX_EXAMPLES = 50_000
FALSE_NEGATIVE_COST = 2.0


class PiiModel(NamedTuple):
    """Boosted trees, linear margin calibration parameters and per-kind probability thresholds."""

    trees: BoostedTrees
    scale: float
    shift: float
    thresholds: dict[str, float]

    def probability(self, candidate: Column) -> Column:
        """Return the calibrated probability that a candidate is PII of its kind."""
        margin = let(features(candidate), self.trees.margin)
        return 1 / (1 + F.exp(-(self.scale * margin + self.shift)))


def _find_min_cost_threshold(
    probs: np.ndarray, positives: np.ndarray, totals: np.ndarray, fn_cost: float
) -> float:
    """Return the lowest-cost threshold, breaking ties by distance to the break-even probability."""

    def cost(threshold: float) -> tuple[float, float]:
        selected = probs >= threshold
        error_cost = (
            fn_cost * positives[~selected].sum() + (totals - positives)[selected].sum()
        )
        return error_cost, abs(threshold - 1 / (1 + fn_cost))

    return min((percent / 100 for percent in range(5, 100, 5)), key=cost)


def fit_pii_model(
    annotated: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    fn_cost: float = FALSE_NEGATIVE_COST,
) -> PiiModel:
    """Train on ``text`` and its labeled ``spans``, each with ``kind``, ``start`` and ``end``.

    At most ``max_examples`` texts are sampled by hash. Two thirds train the trees; the rest are
    held out for calibration and threshold selection. ``fn_cost`` is the cost of a false negative
    relative to a false positive.
    """
    text_hash = F.xxhash64("text")
    candidate = F.col("candidate")
    label = F.exists(
        "spans",
        lambda span: (span["kind"] == candidate["kind"])
        & (span["start"] == candidate["start"])
        & (span["end"] == candidate["end"]),
    )
    rows = sorted(
        annotated.select(sanitize_text().alias("text"), "spans")
        .orderBy(text_hash)
        .limit(max_examples)
        .withColumn("candidate", F.explode(find_candidate_spans(F.col("text"))))
        .filter(~candidate["base"])
        .select(
            features(candidate).alias("features"),
            text_hash.alias("draw"),
            label.alias("is_true"),
        )
        .groupBy("features", F.pmod("draw", 3) == 0)
        .agg(F.count_if("is_true"), F.count("*"))
        .collect()
    )
    if {row[1] for row in rows} != {True, False}:
        raise InputError("the annotated texts hold too few candidates to learn from")
    matrix, held_out, positives, totals = (
        np.array(column) for column in zip(*rows, strict=True)
    )
    trees = fit_trees(matrix[~held_out], positives[~held_out], totals[~held_out])

    matrix = matrix[held_out]
    positives = positives[held_out]
    totals = totals[held_out]
    scale, shift = fit_calibration(trees.margins(matrix), positives, totals)
    probs = sigmoid(scale * trees.margins(matrix) + shift)
    thresholds = {}
    for kind_index, kind in enumerate(KINDS):
        mask = matrix[:, 0] == kind_index
        thresholds[kind] = _find_min_cost_threshold(
            probs[mask], positives[mask], totals[mask], fn_cost
        )
    return PiiModel(trees, scale, shift, thresholds)


def _sort_spans(spans: Column, *keys: str) -> Column:
    """Sort spans by the given keys: any of ``start``, ``longest``, ``likeliest`` and ``kind``."""

    def with_sort_keys(span: Column) -> Column:
        sort_exprs = {
            "start": span["start"],
            "longest": -span["end"],
            "likeliest": -span["probability"] - span["base"].cast("int"),
            "kind": F.array_position(F.lit(list(KINDS)), span["kind"]),
        }
        return F.struct(
            *[sort_exprs[key].alias(key) for key in keys], span.alias("span")
        )

    return F.sort_array(F.transform(spans, with_sort_keys))["span"]


def _running_max_end(spans: Column) -> Column:
    """Return the max ``end`` before each span, then the overall max. Expects ``start`` order."""
    return F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)


def detect_pii_spans(text: Column, model: PiiModel) -> Column:
    """Return the PII spans in non-null text, sorted by ``start`` and then in ``KINDS`` order.

    Each span has ``kind``, ``start``, ``end``, ``base`` and ``probability``. A model-predicted span
    is dropped if another span contains it; for identical offsets, the more probable one is kept.
    """
    thresholds = typed_literal(model.thresholds, "map<string, double>")

    def score_candidate(candidate: Column) -> Column:
        probability = F.when(candidate["base"], 1.0).otherwise(
            model.probability(candidate)
        )
        fields = [
            candidate[name].alias(name) for name in ("kind", "start", "end", "base")
        ]
        return F.struct(*fields, probability.alias("probability"))

    def drop_nested(spans: Column) -> Column:
        return let(
            _running_max_end(spans),
            lambda max_ends: F.filter(
                spans, lambda span, i: span["base"] | (span["end"] > max_ends[i])
            ),
        )

    selected = F.filter(
        F.transform(find_candidate_spans(text), score_candidate),
        lambda span: span["probability"] >= thresholds[span["kind"]],
    )
    deduplicated = let(
        _sort_spans(selected, "start", "longest", "likeliest", "kind"), drop_nested
    )
    return _sort_spans(deduplicated, "start", "kind")


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace each group of overlapping spans with one tag. Return null if there are no spans."""

    def redact(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text.
            segment = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), segment), "UTF-32")

        def render_gap_and_tag(span: Column, i: Column) -> Column:
            tag = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            starts_group = span["start"] >= max_ends[i]
            return F.when(
                starts_group, F.concat(slice_text(max_ends[i], span["start"]), tag)
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(spans, render_gap_and_tag), ""), suffix
        )

    # UTF-32 uses four bytes per code point, so slicing cost depends on length rather than offset.
    utf32_text = F.encode(text, "UTF-32")
    redacted = let(
        utf32_text,
        lambda utf32: let(_running_max_end(spans), lambda ends: redact(utf32, ends)),
    )
    return F.when(F.size(spans) > 0, redacted)


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, with end-exclusive code point offsets.

    Null or empty text has no spans. Duplicate rows and rows with null ids are preserved, other
    columns are ignored, and empty input returns no rows.
    """
    return docs.select(
        "doc_id", detect_pii_spans(sanitize_text(), model).alias("spans")
    )


def redact_pii(
    docs: DataFrame, model: PiiModel, length_column: str | None = None
) -> DataFrame:
    """Replace PII in ``text`` with tags such as ``[EMAIL]``, preserving all rows and columns.

    If given, ``length_column`` is set to the new length of each redacted text. Rows with no PII
    or no text are unchanged.
    """
    text = sanitize_text()
    temp_column = unique_column_name(docs, "redacted")
    redacted = let(
        detect_pii_spans(text, model), lambda spans: _redact_spans(text, spans)
    )
    updates = {"text": F.coalesce(temp_column, "text")}
    if length_column:
        updates[length_column] = F.coalesce(F.length(temp_column), length_column)
    return docs.withColumn(temp_column, redacted).withColumns(updates).drop(temp_column)
