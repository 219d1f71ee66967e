"""Chat transcripts rebuilt from event logs and rendered for training.

A log holds what a chat service streamed: pieces of messages, edits and regenerated
answers. Per conversation the events are put in sequence and folded into the final
messages, which a template then renders, marked with what a model should learn from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A rendered turn is OPEN role MIDDLE text CLOSE. Escaped roles and texts hold no "<",
# so none of these strings can occur inside them.
OPEN, MIDDLE, CLOSE = "<turn>", "<says>", "</turn>\n"


def escaped(text: Column) -> Column:
    """Text without "<"; ``unescaped`` gives the original back."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\e")), F.lit("<"), F.lit("\\l"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\e"), F.lit("\\"))


def final_messages(events: DataFrame) -> DataFrame:
    """Fold an event log into one row per message: conv_id, seq (of its first event), role, text.

    ``events`` has conv_id, message_id, seq, kind, role and text. A ``delta`` adds its text
    to the message, an ``edit`` replaces what the message said so far, and ``regenerate``
    empties it for the deltas that follow. Null texts count as empty, any other kind as
    a delta. The first role given is the message's; without any it is empty. Events with
    equal seq are taken in order of kind and text, and null seqs come first. Events
    that are equal in every column were delivered twice and count once.
    """
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), "role")
    log = events.groupBy("conv_id", "message_id").agg(F.array_sort(F.collect_set(event)).alias("log"))
    places = F.transform("log", lambda e, i: F.when(e.kind.isin("edit", "regenerate"), i + 1).otherwise(1))
    live = F.expr("slice(log, last_start, size(log))")
    return log.withColumn("last_start", F.array_max(places)).select(
        "conv_id",
        F.col("log")[0].seq.alias("seq"),
        "message_id",
        F.coalesce(F.get(F.filter(F.transform("log", lambda e: e.role), lambda r: r.isNotNull()), F.lit(0)), F.lit("")).alias("role"),
        F.array_join(F.transform(live, lambda e: F.when(e.kind == "regenerate", "").otherwise(e.text)), "").alias("text"),
    )


def render(messages: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id and ``segments``, its text in pieces.

    Joined, the pieces are the formatted conversation. Each piece says whether it is under
    the loss mask: the texts of ``learn_role``, without the marks around them. Messages
    stand in order of seq, then message_id.
    """
    rows = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("seq", "message_id", "role", "text"))).alias("turns"))
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                piece(F.concat(F.lit(OPEN), escaped(t.role), F.lit(MIDDLE)), F.lit(False)),
                piece(escaped(t.text), t.role == learn_role),
                piece(F.lit(CLOSE), F.lit(False)),
            ),
        )
    )
    return rows.select("conv_id", segments.alias("segments"))


def parse(rendered: DataFrame) -> DataFrame:
    """Read rendered conversations back.

    Columns: conv_id, formatted (the whole text), turns (role and text, from the formatted
    text alone) and loss_text (all text under the loss mask, unescaped).
    """
    formatted = F.array_join(F.transform("segments", lambda s: s.text), "")
    learned = F.transform(F.filter("segments", lambda s: s.loss), lambda s: unescaped(s.text))
    # The last part follows the last turn's end and is empty.
    parts = F.expr(f"slice(split(formatted, '{CLOSE.strip()}\\n'), 1, greatest(size(split(formatted, '{CLOSE.strip()}\\n')) - 1, 0))")
    turn = lambda p: F.struct(
        unescaped(F.substring_index(F.substr(p, F.lit(len(OPEN) + 1)), MIDDLE, 1)).alias("role"),
        unescaped(F.substring_index(p, MIDDLE, -1)).alias("text"),
    )
    return (
        rendered.select("conv_id", formatted.alias("formatted"), F.array_join(learned, "").alias("loss_text"))
        .withColumn("parts", parts)
        .select("conv_id", "formatted", F.transform("parts", turn).alias("turns"), "loss_text")
    )


def conversation_digests(parsed: DataFrame) -> DataFrame:
    """Sizes and digests of parsed conversations, to compare them with their source."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
