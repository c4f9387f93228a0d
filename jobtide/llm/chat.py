"""Apply a chat template to multimodal training conversations using only Spark SQL.

Each turn is rendered as `<turn ROLE>CONTENT</turn>` followed by a newline. Image, audio and
document attachments appear in the content as placeholders such as `<image/>`. `&`, `<` and `>` are
XML-escaped in roles and text, which prevents delimiter or placeholder injection and is reversible.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    greatest,
    lit,
    octet_length,
    posexplode,
    replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_sum,
    when,
)

# Schema of a content part. Each part type uses `type` and a subset of the other fields.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
# Replacements are applied in this order.
ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}
TURN_START = "<turn "
ROLE_END = ">"
TURN_END = "</turn>\n"

TRAINED_ROLE = "assistant"
TURNS_PER_SEGMENT = 1024
SEGMENT_KEY = ["conv_id", "segment"]


def content_part(part_type: str, **fields: Column) -> Column:
    """Build a content part struct of the given type. Omitted `PART_FIELDS` are null."""
    values = {"type": lit(part_type), **fields}
    typed_fields = [
        lit(values.get(name)).cast(dtype).alias(name)
        for name, dtype in PART_FIELDS.items()
    ]
    return struct(*typed_fields)


def escape(text: Column) -> Column:
    """Escape the template's reserved characters. Null becomes an empty string."""
    text = coalesce(text, lit(""))
    for char, entity in ESCAPES.items():
        text = replace(text, lit(char), lit(entity))
    return text


def unescape(text: Column) -> Column:
    """Reverse `escape` to restore the original text."""
    for char, entity in reversed(ESCAPES.items()):
        text = replace(text, lit(entity), lit(char))
    return text


@dataclass(frozen=True)
class PartVisitor:
    """Flattens a content part into its rendered `text` and an optional `attachment`.

    An attachment holds its `kind`, its `uri` and the number of `tokens` its placeholder expands to.
    Missing or non-positive sizes default to the minimum of one patch, audio token or page.
    Override a `visit_*` method to format that part type for a different model.
    """

    patch_pixels: int = 28
    audio_tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type. Null parts and parts without a type are treated as text."""
        part_type = coalesce(part["type"], lit("text"))
        return (
            when(part_type == "text", self.visit_text(part))
            .when(part_type == "image", self.visit_image(part))
            .when(part_type == "audio", self.visit_audio(part))
            .when(part_type == "document", self.visit_document(part))
            .otherwise(self.visit_unknown(part))
        )

    def visit_text(self, part: Column) -> Column:
        return _flattened_part(escape(part["text"]))

    def visit_image(self, part: Column) -> Column:
        patches_x, patches_y = (
            _ceil_at_least_one(part[dim] / self.patch_pixels)
            for dim in ("width", "height")
        )
        return self.placeholder("image", part, patches_x * patches_y)

    def visit_audio(self, part: Column) -> Column:
        num_tokens = _ceil_at_least_one(part["seconds"] * self.audio_tokens_per_second)
        return self.placeholder("audio", part, num_tokens)

    def visit_document(self, part: Column) -> Column:
        return self.placeholder(
            "document", part, _ceil_at_least_one(part["pages"]) * self.tokens_per_page
        )

    def visit_unknown(self, part: Column) -> Column:
        return self.placeholder("unknown", part, lit(1))

    def placeholder(self, kind: str, part: Column, num_tokens: Column) -> Column:
        return _flattened_part(
            lit(f"<{kind}/>"), struct(lit(kind), part["uri"], num_tokens)
        )


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor | None = None,
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Format `turns` (`conv_id`, `turn`, `role`, `parts`: an array of `content_part`).

    Conversations are split into one row per `turns_per_segment` turn numbers, so very long ones are
    distributed across tasks. Concatenating the texts in `segment` order gives the full
    conversation. The output columns are `conv_id`, `segment`, `n_turns`, `text`, `loss_spans` (the
    zero-based `start` and `length` of each assistant text part, in UTF-8 bytes), `attachments` (in
    placeholder order, each with its `start` offset) and `attachment_tokens` (null only on
    overflow).

    Every input row counts as a turn, including duplicates. Ties on `turn` are broken by role and
    content, and null turn numbers sort last. Rows with a null `conv_id` form one conversation. Null
    roles, texts and part arrays are treated as empty, and text is never truncated. Extra columns
    are ignored, and empty input produces empty output.
    """
    visit = (visitor or PartVisitor()).visit
    is_trained_role = col("role").eqNullSafe(TRAINED_ROLE)

    def with_loss_flag(part: Column, is_target: Column) -> Column:
        return part.withField("loss", is_target & part["attachment"].isNull())

    def make_delimiter(text: Column) -> Column:
        return array(with_loss_flag(_flattened_part(text), lit(False)))

    flattened_parts = transform(coalesce("parts", array()), lambda part: visit(part))
    pieces = concat(
        make_delimiter(concat(lit(TURN_START), escape(col("role")), lit(ROLE_END))),
        transform(flattened_parts, lambda part: with_loss_flag(part, is_trained_role)),
        make_delimiter(lit(TURN_END)),
    )
    turn = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    segment = call_function("div", turn, lit(turns_per_segment))
    segmented_df = turns.select("conv_id", segment, turn, pieces).toDF(
        *SEGMENT_KEY, "turn", "all"
    )

    segment_window = Window.partitionBy(*SEGMENT_KEY)
    numbered_df = segmented_df.withColumn(
        "number", row_number().over(segment_window.orderBy("turn", "all"))
    )
    exploded_df = numbered_df.select(
        *SEGMENT_KEY, "number", posexplode("all").alias("place", "piece")
    )
    length = octet_length("piece.text")
    attachment = col("piece.attachment")
    cumulative_window = segment_window.orderBy("number", "place").rowsBetween(
        Window.unboundedPreceding, 0
    )
    offsets_df = exploded_df.withColumn(
        "start", F.sum(length).over(cumulative_window) - length
    )

    def collect_sorted(condition: Column, *fields: Column | str) -> Column:
        return sort_array(collect_list(when(condition, struct("start", *fields))))

    return offsets_df.groupBy(*SEGMENT_KEY).agg(
        F.max("number").cast("long").alias("n_turns"),
        array_join(collect_sorted(length > 0, "piece.text")["text"], "").alias("text"),
        collect_sorted(col("piece.loss") & (length > 0), length.alias("length")).alias(
            "loss_spans"
        ),
        collect_sorted(attachment.isNotNull(), "piece.attachment.*").alias(
            "attachments"
        ),
        try_sum(coalesce(attachment["tokens"], lit(0))).alias("attachment_tokens"),
    )


def text_turns_to_parts(turns: DataFrame) -> DataFrame:
    """Convert each turn's `text` to a `parts` array containing a single text part."""
    parts = array(content_part("text", text=col("text")))
    return turns.select("conv_id", "turn", "role", parts.alias("parts"))


def parse_turns(text: Column) -> Column:
    """Parse formatted text into each turn's unescaped `role` and `text`, keeping placeholders."""

    def parse_turn(fields: Column) -> Column:
        role = substr(fields[0], lit(len(TURN_START) + 1))
        return struct(unescape(role).alias("role"), unescape(fields[1]).alias("text"))

    turns = F.filter(split(text, TURN_END), lambda turn: turn != "")
    return transform(
        turns, lambda turn: _bind_once(split(turn, ROLE_END, 2), parse_turn)
    )


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Return the text covered by `loss_spans`, concatenated in order and unescaped."""

    def extract_spans(text_bytes: Column) -> Column:
        return transform(
            loss_spans,
            lambda span: substr(
                text_bytes, (span["start"] + 1).cast("int"), span["length"]
            ),
        )

    return unescape(
        array_join(
            _bind_once(text.cast("binary"), extract_spans).cast("array<string>"), ""
        )
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if it is referenced repeatedly."""
    return transform(array(value), func)[0]


def _flattened_part(text: Column, attachment: Column | None = None) -> Column:
    typed_attachment = lit(attachment).cast(
        "struct<kind: string, uri: string, tokens: long>"
    )
    return struct(text.alias("text"), typed_attachment.alias("attachment"))


def _ceil_at_least_one(value: Column) -> Column:
    """Round `value` up, with a minimum of 1."""
    return greatest(ceil(value), lit(1))
