"""Chat conversations rebuilt from their event log and rendered for training.

Messages are logged as events: started, streamed in pieces, edited, generated again. Grouping by
message and sorting by sequence number folds them into final texts, all in Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
RESETS = ("start", "edit", "regenerate")


def escape(text: Column) -> Column:
    """``text`` without control strings: every ``<|``, ``<_|``, ``<__|`` ... gets one more underscore."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(_*+)\|", r"<_$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<_(_*+)\|", r"<$1|")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (``conv_id``, ``seq``, ``role``, ``text``) of an event log.

    ``events`` has ``conv_id``, ``message``, ``seq``, ``kind``, ``role`` and ``text``. ``start`` opens a message with a
    role and perhaps text, ``delta`` adds text, ``edit`` replaces all text so far, and ``regenerate``
    drops it for the pieces that follow. A message stands where its first event does. An event
    delivered twice counts once; events with the same number go by kind and text. NULL text is
    empty, NULL ids are ids like any other, and a message without a start has an empty role.
    """
    message = Window.partitionBy("conv_id", "message")
    events = events.select("conv_id", "message", "seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    reset = F.max(F.when(F.col("kind").isin(*RESETS), F.col("seq"))).over(message)
    live = F.when(F.col("reset").isNull() | (F.col("seq") >= F.col("reset")), F.struct("seq", "kind", "text"))
    # A reset and pieces with its own number: the reset comes first, as its text is the start.
    ordered = F.array_sort(F.collect_set(live), lambda a, b: F.when(a["seq"] != b["seq"], F.when(a["seq"] < b["seq"], -1).otherwise(1))
                           .when(a["kind"] != b["kind"], F.when(a["kind"] > b["kind"], -1).otherwise(1))
                           .when(a["text"] < b["text"], -1).when(a["text"] > b["text"], 1).otherwise(0))
    return (events.withColumn("reset", reset).groupBy("conv_id", "message")
            .agg(F.min("seq").alias("seq"), F.coalesce(F.min(F.when(F.col("kind") == "start", F.col("role"))), F.lit("")).alias("role"),
                 F.array_join(F.transform(ordered, lambda e: e["text"]), "").alias("text")))


def render_conversations(messages: DataFrame) -> DataFrame:
    """``segments`` and ``formatted`` for each conversation of ``messages`` (``conv_id``, ``seq``, ``role``, ``text``).

    A segment is a piece of text and whether it counts for the loss: assistant texts do, marks, roles and
    other texts don't. ``formatted`` is all segments joined. One conversation becomes one row.
    """
    turns = F.array_sort(F.collect_list(F.struct("seq", "role", "text")))
    role = lambda t: F.replace(F.replace(escape(t["role"]), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(START), role(t), F.lit("\n")), F.lit(False)),
        segment(escape(t["text"]), t["role"] == "assistant"), segment(F.lit(END), F.lit(False)))))
    return (messages.groupBy("conv_id").agg(turns.alias("turns")).select("conv_id", segments.alias("segments"))
            .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")))


def read_turns(formatted: Column) -> Column:
    """Roles and texts of a formatted conversation, as they were before escaping."""
    parts = F.split(formatted, r"<\|im_start\|>", -1)
    parts = F.slice(parts, 2, F.size(parts))

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - 1 - len(END))
        role = F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))
    return F.transform(parts, turn)


def format_conversations(events: DataFrame) -> DataFrame:
    """Conversations of an event log, formatted for training (see the parts above)."""
    return render_conversations(fold_events(events))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Sizes and digests of what can be read back from formatted conversations, to compare runs by."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    return (formatted.select("conv_id", read_turns(F.col("formatted")).alias("turns"), loss.alias("loss"), "formatted")
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
