"""Column helpers for scanner output: arrays of `(kind, start, end, ...)` spans sorted by `start`.

Offsets are zero-based code point indices, and `end` is exclusive.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    concat_ws,
    greatest,
    lit,
    sha2,
    size,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
)

from scoreloom.llm.columns import chunk_array, bind_once


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end`."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def span_report(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    """Build report columns: `n_<kind>` counts and a `base_sha256` digest for `base_kinds`, plus all `spans`."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span.kind.isin(*kinds))

    return [
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with `<KIND>`. Overlapping spans share the first placeholder; null stays null."""

    def make_state(output: Column, offset: Column) -> Column:
        return struct(output.alias("written"), offset.alias("read"))

    def redact_chunk(state: Column, chunk: Column) -> Column:
        def redact_suffix(suffix: Column) -> Column:
            def redact_span(acc: Column, span: Column) -> Column:
                gap = substring(
                    suffix, acc.read - state.read + 1, span.start - acc.read
                )
                redacted = concat(
                    acc.written, gap, lit("<"), upper(span.kind), lit(">")
                )
                output = when(span.start >= acc.read, redacted).otherwise(acc.written)
                return make_state(output, greatest(acc.read, span.end))

            initial = make_state(lit(""), state.read)
            return aggregate(
                chunk,
                initial,
                redact_span,
                lambda acc: make_state(concat(state.written, acc.written), acc.read),
            )

        # Seeking to a code point takes linear time, so each chunk seeks from the end of the previous one.
        return bind_once(substr(text, state.read + 1), redact_suffix)

    def append_tail(state: Column) -> Column:
        return concat(state.written, substr(text, state.read + 1))

    return bind_once(
        spans,
        lambda bound_spans: aggregate(
            chunk_array(bound_spans),
            make_state(lit(""), lit(0)),
            redact_chunk,
            append_tail,
        ),
    )
