"""Render conversations as ChatML from each participant's perspective, with loss masks, using only Spark SQL.

In each rendering, the participant's turns take the assistant role and count towards the loss, other participants
become named users, and system turns keep their role::

    <|im_start|>user name=ada
    Hello<|im_end|>
    <|im_start|>assistant
    Good morning<|im_end|>
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import JoinSide, skew_aware_join
from tallyhouse.operators.ranking import add_running_totals

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM, UNKNOWN = "system", "unknown"

# Per-turn character allowance for special tokens and the role, used when sizing parts.
_TURN_OVERHEAD = 40


def _prepare_turns(conversations: DataFrame) -> DataFrame:
    """Sanitize speaker and content to prevent special token injection, and add each turn's sort key and size."""
    sanitized_role = F.regexp_replace(F.trim("role"), r"[\s<|>]+", "_")
    turns = conversations.select(
        F.struct("conv_id").alias("conversation"),
        "turn",
        F.coalesce(F.nullif(sanitized_role, F.lit("")), F.lit(UNKNOWN)).alias(
            "speaker"
        ),
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"<\|(im_start|im_end)\|>", "<| $1 |>"
        ).alias("content"),
    )
    sort_key = F.struct(
        F.isnull("turn").alias("last"),
        "turn",
        "speaker",
        F.md5("content").alias("digest"),
    )
    return turns.withColumns(
        {
            "place": sort_key,
            "size": F.length("speaker") + F.length("content") + _TURN_OVERHEAD,
        }
    )


def _expand_short_conversations(turns: DataFrame) -> DataFrame:
    """Assign all turns to part 0 and explode each into one row per participant (``perspective``)."""
    speakers = F.collect_set(F.nullif("speaker", F.lit(SYSTEM))).over(
        Window.partitionBy("conversation")
    )
    with_speakers = turns.withColumns(
        {"part": F.lit(0).cast("long"), "speakers": speakers}
    )
    return with_speakers.withColumn("perspective", F.explode("speakers"))


def _expand_long_conversations(turns: DataFrame, part_chars: int) -> DataFrame:
    """Assign turns to parts of ``part_chars`` characters by start offset and replicate them for each participant.

    Participants are added with a join because a window over the whole conversation would run in a single task.
    """
    with_totals = add_running_totals(
        turns, ["place"], ["conversation"], part=F.col("size")
    )
    with_parts = with_totals.withColumn(
        "part", F.floor((F.col("part") - F.col("size")) / part_chars)
    )
    non_system_turns = turns.filter(F.col("speaker") != SYSTEM)
    participants = non_system_turns.select(
        "conversation", F.col("speaker").alias("perspective")
    ).distinct()
    return skew_aware_join(with_parts, participants, ["conversation"], "place")


def _build_message() -> Column:
    """Build a turn's ``(role, name, content)`` struct, with the role assigned relative to ``perspective``."""
    speaker = F.col("speaker")
    role = (
        F.when(speaker == SYSTEM, SYSTEM)
        .when(speaker == F.col("perspective"), "assistant")
        .otherwise("user")
    )
    return F.struct(
        role.alias("role"), F.when(role == "user", speaker).alias("name"), "content"
    )


def _render_conversations(turns: DataFrame) -> DataFrame:
    """Render turns and aggregate them into one row per conversation, part and perspective."""
    messages = turns.withColumn("message", _build_message())
    header = F.concat(
        F.lit(START), F.concat_ws(" name=", "message.role", "message.name"), F.lit("\n")
    )
    turn_window = Window.partitionBy("conversation", "part", "perspective").orderBy(
        "place"
    )
    rendered = messages.withColumn(
        "rendered", F.concat(header, "content", F.lit(END + "\n"))
    ).withColumn(
        "end",
        F.sum(F.length("rendered")).over(
            turn_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        - 1,
    )
    aggregated = rendered.groupBy("conversation", "part", "perspective").agg(
        F.sort_array(F.collect_list(F.struct("end", "rendered", "message"))).alias(
            "turns"
        )
    )

    def build_loss_span(turn: Column) -> Column:
        start = turn["end"] - F.length(turn["message"]["content"]) - len(END)
        return F.struct(start.alias("start"), turn["end"].alias("end"))

    assistant_turns = F.filter(
        "turns", lambda turn: turn["message"]["role"] == "assistant"
    )
    return aggregated.select(
        "conversation.conv_id",
        "part",
        "perspective",
        F.concat_ws("", "turns.rendered").alias("text"),
        F.transform(assistant_turns, build_loss_span).alias("loss_spans"),
        F.col("turns.message").alias("messages"),
    )


def render_perspectives(
    conversations: DataFrame, part_chars: int = 200_000
) -> DataFrame:
    """Render ``(conv_id, turn, role, text)`` rows as ``(conv_id, part, perspective, text, loss_spans, messages)``.

    Every role except ``system`` is a participant. ``loss_spans`` are the end-exclusive code point ranges of ``text``
    that cover the participant's own content and end tokens. Conversations longer than ``part_chars`` are split into
    parts at turn boundaries to limit the data aggregated in one task. Every part is rendered for every participant,
    with empty spans if they have no turns in it, so concatenating their parts in order gives the full conversation.

    Null or blank roles become ``unknown``, null text is treated as empty, and null IDs form one conversation. Turns
    are ordered by turn number (nulls last), then by speaker and text hash. Duplicate rows are kept as separate turns.
    Conversations with only system turns have no participants and produce no rows. Special tokens in the text are
    escaped, and other columns are ignored.
    """
    turns = _prepare_turns(conversations)
    sizes = turns.groupBy("conversation").agg(F.sum("size").alias("size"))
    long_ids = JoinSide(sizes.filter(F.col("size") > part_chars).select("conversation"))
    rendered_short = _render_conversations(
        _expand_short_conversations(
            skew_aware_join(turns, long_ids, ["conversation"], "place", "left_anti")
        )
    )
    if not long_ids.measures["row_count"]:
        return rendered_short
    long_turns = skew_aware_join(
        turns, long_ids, ["conversation"], "place", "left_semi"
    )
    return rendered_short.unionByName(
        _render_conversations(_expand_long_conversations(long_turns, part_chars))
    )
