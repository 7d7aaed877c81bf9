r"""A chat template with reversible escaping and a loss mask, using only built-in Spark functions.

    <s>[SYS]be brief[/SYS][INST]a question[/INST][ANS]an answer</s>[ROLE]tool[SAYS]a result[/ROLE]

Control strings within a text are escaped by inserting a backslash after their first character: `<\/s>`. If backslashes
are already present there, one more is added, so removing one always restores the original text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    decode,
    encode,
    first,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from lendlake.llm.frames import text_or_empty

BOS_TOKEN = "<s>"
# Opening and closing markers per role. Any other role name is written between the first two FALLBACK_ROLE_MARKERS.
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANS]", "</s>"),
}
FALLBACK_ROLE_MARKERS = ("[ROLE]", "[SAYS]", "[/ROLE]")
CONTROL_STRINGS = (
    BOS_TOKEN,
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    *FALLBACK_ROLE_MARKERS,
)

# The UTF-32 decoder strips one leading byte order mark, so prepend one to preserve any that belongs to the text.
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def format_turns(
    turns: DataFrame, keys: Sequence[str], passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Render each key's turns (`role`, `text`) as one `formatted` string, ordered by their unique `position`.

    `loss_spans` holds the zero-based `start` and the `length`, in code points, of each assistant text, excluding
    markers. `passthrough_columns` are preserved and must be constant per key. A null role or text is treated as empty.
    Each conversation is aggregated into a single value, so it must fit in a task's memory.
    """
    role = text_or_empty("role")
    text = text_or_empty("text")
    markers_by_role = create_map(
        *[
            lit(value)
            for name, pair in ROLE_MARKERS.items()
            for value in (name, list(pair))
        ]
    )
    markers = try_element_at(markers_by_role, role)
    key_aliases = [f"key{i}" for i in range(len(keys))]
    parts = turns.select(
        *[col(name).alias(alias) for name, alias in zip(keys, key_aliases)],
        struct(*keys, *passthrough_columns).alias("about"),
        "position",
        (role == "assistant").alias("learned"),
        coalesce(
            markers[0],
            concat(
                lit(FALLBACK_ROLE_MARKERS[0]),
                escape(role),
                lit(FALLBACK_ROLE_MARKERS[1]),
            ),
        ).alias("opening"),
        escape(text).alias("body"),
        coalesce(markers[1], lit(FALLBACK_ROLE_MARKERS[2])).alias("closing"),
    )
    rendered_turn = concat("opening", "body", "closing")
    end_offset = len(BOS_TOKEN) + F.sum(length(rendered_turn)).over(
        Window.partitionBy(*key_aliases).orderBy("position")
    )
    span = struct(
        (end_offset - length("closing") - length("body")).alias("start"),
        length("body").alias("length"),
    )
    turn = struct(
        "position",
        rendered_turn.alias("whole"),
        when(col("learned"), span).alias("span"),
    )
    conversations = (
        parts.withColumn("turn", turn)
        .groupBy(*key_aliases)
        .agg(
            first("about").alias("about"),
            sort_array(collect_list("turn")).alias("turns"),
        )
    )
    formatted = concat(lit(BOS_TOKEN), array_join("turns.whole", "")).alias("formatted")
    return conversations.select(
        "about.*", formatted, array_compact("turns.span").alias("loss_spans")
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of (`role`, `text`) structs."""
    opening_pattern = "|".join(
        _quote_regex(opening) for opening, _ in ROLE_MARKERS.values()
    )
    closing_pattern = "|".join(
        _quote_regex(closing)
        for *_, closing in [*ROLE_MARKERS.values(), FALLBACK_ROLE_MARKERS]
    )
    header_pattern = rf"(?s)\A(?:{_quote_regex(BOS_TOKEN)})?(?:({opening_pattern})|{_quote_regex(FALLBACK_ROLE_MARKERS[0])}(.*?){_quote_regex(FALLBACK_ROLE_MARKERS[1])})"
    role_by_marker = create_map(
        *[
            lit(value)
            for role, (opening, _) in ROLE_MARKERS.items()
            for value in (opening, role)
        ]
    )

    def parse_turn(turn):
        header, opening, fallback_role = (
            regexp_extract(turn, header_pattern, group) for group in (0, 1, 2)
        )
        role = coalesce(
            try_element_at(role_by_marker, opening), unescape(fallback_role)
        )
        return struct(
            role.alias("role"), unescape(substr(turn, length(header) + 1)).alias("text")
        )

    return transform(array_remove(split(formatted, closing_pattern), ""), parse_turn)


def extract_loss_text(formatted: Column, spans: Column) -> Column:
    """Return the unescaped text of the loss spans, concatenated without a separator.

    Spans are sliced from a fixed-width UTF-32 copy. With UTF-8, each slice would scan from the start of the string.
    """

    def concat_spans(utf32_bytes):
        def extract_span(span):
            span_bytes = substr(utf32_bytes, 4 * span.start + 1, 4 * span.length)
            return unescape(decode(concat(lit(_BYTE_ORDER_MARK), span_bytes), "UTF-32"))

        return array_join(transform(spans, extract_span), "")

    return transform(array(encode(formatted, "UTF-32")), concat_spans)[0]


def escape(text: Column) -> Column:
    return regexp_replace(text, _control_prefix_pattern(r"\\*"), r"$0\\")


def unescape(text: Column) -> Column:
    unescaped = regexp_replace(
        text, "(" + _control_prefix_pattern(r"\\+") + r")\\", "$1"
    )
    return when(text.contains("\\"), unescaped).otherwise(text)


def _control_prefix_pattern(escape_pattern: str) -> str:
    """Build a regex matching a control string's first character when followed by `escape_pattern` and its suffix."""
    suffixes_by_prefix = {}
    for control in CONTROL_STRINGS:
        suffixes_by_prefix.setdefault(control[0], []).append(_quote_regex(control[1:]))
    return "|".join(
        f"{_quote_regex(prefix)}(?={escape_pattern}(?:{'|'.join(suffixes)}))"
        for prefix, suffixes in suffixes_by_prefix.items()
    )


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"
