"""Convert conversations to training examples: one per reply, with all preceding turns as context."""

from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    explode,
    inline,
    lead,
    left,
    length,
    lit,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from stationlake.llm.expressions import let, text_or_empty

EXAMPLES_PER_BLOCK = 16


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template that formats a turn as ``start``, role, ``separator``, text, ``end``.

    To prevent control token injection, any marker or ``reserved`` string in a role or text is escaped with a backslash
    after its first character. If backslashes are already there, one more is added, so escaping is reversible. All other
    text is unchanged.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        tokens = self.control_strings
        first_chars = {token[:1] for token in tokens}
        if any(
            len(token) < 2 or "\\" in token or first_chars & set(token[1:])
            for token in tokens
        ):
            raise ValueError(
                "A control string needs two characters, no backslash, and no opening character inside."
            )

    @property
    def control_strings(self) -> list[str]:
        """The distinct turn markers and reserved strings, sorted."""
        return sorted({self.start, self.separator, self.end, *self.reserved})

    def escape(self, text: Column) -> Column:
        """``text`` without any control string."""
        pattern = "|".join(
            f"{first_char}(?={suffix})" for first_char, suffix in self._patterns()
        )
        return regexp_replace(text, pattern, r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        pattern = "|".join(
            rf"(?<={first_char}\\)(?={suffix})"
            for first_char, suffix in self._patterns()
        )
        return regexp_replace(text, rf"\\(?:{pattern})", "")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted example into an array of turns, each a struct of the original ``role`` and ``text``."""

        def parse_turn(parts: Column) -> Column:
            text = left(parts[1], length(parts[1]) - len(self.end))
            return struct(
                self.unescape(parts[0]).alias("role"), self.unescape(text).alias("text")
            )

        turns = F.filter(
            split(formatted, _escape_regex(self.start)), lambda _, i: i > 0
        )
        return transform(
            turns,
            lambda turn: let(split(turn, _escape_regex(self.separator)), parse_turn),
        )

    def _patterns(self) -> list[tuple[str, str]]:
        """Each first character of a control string, with the pattern of what follows it in one."""
        by_first_char = groupby(self.control_strings, key=lambda token: token[0])
        return [
            (
                _escape_regex(first_char),
                rf"\\*+(?:{'|'.join(_escape_regex(token[1:]) for token in tokens)})",
            )
            for first_char, tokens in by_first_char
        ]


def _escape_regex(text: str) -> str:
    return rf"\Q{text}\E"


def build_prefix_examples(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
) -> DataFrame:
    """Build one example per ``target_role`` turn from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each example has ``conv_id``, ``n_turns`` and ``text``, the formatted turns up to and including its reply. The loss
    span covers only that reply: zero-based code point offsets ``[loss_start, loss_end)``. ``is_whole`` flags the
    example that contains the full conversation. If a conversation does not end with a reply, that example is emitted
    with an empty span so that no turn is lost; filter on ``has_reply`` to exclude it from training.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows count as separate turns. A null
    role or text is treated as empty, rows with a null ``conv_id`` form one conversation, and other columns are ignored.

    Each conversation must fit in a single column value, since its last example contains all of it. Output size is
    quadratic in conversation length, so long conversations are spread across tasks in blocks of ``EXAMPLES_PER_BLOCK``
    examples.
    """
    conversations = _format_transcripts(turns, template, target_role)
    is_long = size("cuts") > EXAMPLES_PER_BLOCK
    block_starts = sequence(lit(1), size("cuts"), lit(EXAMPLES_PER_BLOCK))
    blocks = (
        conversations.filter(is_long)
        .withColumn("first", explode(block_starts))
        .withColumn("cuts", F.slice("cuts", "first", EXAMPLES_PER_BLOCK))
        .withColumn("transcript", left("transcript", array_max("cuts.length")))
        .repartition("conv_id", "first")
        .drop("first")
    )
    examples = (
        conversations.filter(~is_long)
        .unionByName(blocks)
        .select("conv_id", "transcript", inline("cuts"))
    )
    text = left("transcript", "length").alias("text")
    return examples.select(
        "conv_id", "n_turns", text, "loss_start", "loss_end", "has_reply", "is_whole"
    )


def _format_transcripts(
    turns: DataFrame, template: ChatTemplate, target_role: str
) -> DataFrame:
    """Return one row per conversation with its formatted ``transcript`` and example boundaries (``cuts``)."""
    normalized = turns.select(
        "conv_id",
        "turn",
        (text_or_empty("role") == target_role).alias("has_reply"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    numbered = normalized.withColumns(
        {
            "n_turns": row_number().over(turn_window),
            "is_whole": lead("has_reply").over(turn_window).isNull(),
        }
    )
    header = concat(
        lit(template.start), template.escape(col("role")), lit(template.separator)
    )
    cumulative_window = turn_window.rowsBetween(Window.unboundedPreceding, 0)
    formatted = (
        numbered.withColumn("body", template.escape(col("text")))
        .withColumn("written", concat(header, "body", lit(template.end)))
        .withColumn(
            "length", F.sum(length("written")).over(cumulative_window).cast("int")
        )
        .withColumn("loss_end", col("length") - len(template.end))
        .withColumn(
            "loss_start",
            col("loss_end") - when(col("has_reply"), length("body")).otherwise(0),
        )
    )
    boundary = struct(
        "n_turns", "length", "loss_start", "loss_end", "has_reply", "is_whole"
    )
    return formatted.groupBy("conv_id").agg(
        array_join(
            sort_array(collect_list(struct("n_turns", "written")))["written"], ""
        ).alias("transcript"),
        sort_array(
            collect_list(when(col("has_reply") | col("is_whole"), boundary))
        ).alias("cuts"),
    )
