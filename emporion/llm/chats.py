"""Rebuilds chats from their event logs and formats them for training.

A chat arrives as events: messages open, their text streams in as deltas, is edited
or regenerated. Folding the events of a message in order gives its final text. The
messages are then rendered with a template that marks each turn, and whose marks
are escaped wherever a text holds them, so a text can never open or close a turn.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Template(NamedTuple):
    """The marks of a turn: ``begin`` role ``middle`` text ``end``.

    Marks have two characters at least, no backslash, and none is part of another.
    """

    begin: str = "[INST]"
    middle: str = "[/INST]"
    end: str = "</s>"

    def escape(self, text: Column) -> Column:
        """Puts a backslash behind the first character of each mark; one more if there are some."""
        return F.regexp_replace(text, "|".join(rf"(?<={re.escape(x[0])})(?=\\*+{re.escape(x[1:])})" for x in self), r"\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, "|".join(rf"(?<={re.escape(x[0])})\\(?=\\*+{re.escape(x[1:])})" for x in self), "")

    def read(self, formatted: Column) -> Column:
        """The turns in a formatted chat: an array of role and text."""
        turns = F.split(formatted, re.escape(self.end))

        def turn(x: Column) -> Column:
            parts = F.split(F.substring(x, F.lit(len(self.begin) + 1), F.length(x)), re.escape(self.middle), 2)
            return F.struct(self.unescape(parts[0]).alias("role"), self.unescape(parts[1]).alias("text"))

        # Nothing follows the last end mark.
        return F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), turn)


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages of each conversation: conv_id, place (their order), role and text.

    Takes conv_id, message, sequence, kind, role and text. Kinds are ``open`` (a
    message begins, perhaps with text), ``delta`` (text is added), ``edit`` (text takes the
    place of all before), ``regenerate`` (the same, with text to follow as deltas) and
    ``delete``. Events count in order of sequence, then kind and text; a message
    stands where its first event does, and its role is the last one given. A NULL text
    adds nothing, and unknown or NULL kinds are deltas. Rows without conv_id or message
    count as a conversation or message of their own.
    """
    event = F.struct("sequence", F.coalesce("kind", F.lit("delta")).alias("kind"), F.coalesce("text", F.lit("")).alias("text"), "role")
    log = events.groupBy("conv_id", "message").agg(F.array_sort(F.collect_list(event)).alias("log"))
    places = F.transform("log", lambda e, i: F.when(e["kind"].isin("open", "edit", "regenerate", "delete"), i))
    last = F.coalesce(F.array_max(places), F.lit(0))
    final = F.slice("log", last + 1, F.size("log") - last)
    roles = F.filter("log.role", lambda x: x.isNotNull())
    return log.where(F.coalesce(F.col("log")[last]["kind"] != "delete", F.lit(True))).select(
        "conv_id", F.struct(F.col("log")[0]["sequence"].alias("sequence"), "message").alias("place"),
        F.coalesce(F.try_element_at(roles, F.lit(-1)), F.lit("")).alias("role"), F.array_join(final["text"], "").alias("text"))


def format_chats(messages: DataFrame, template: Template = Template(), learned: str = "assistant") -> DataFrame:
    """One row for each conversation: conv_id and segments, an array of text and loss.

    The segments' texts joined are the formatted chat, and those with loss, the texts
    of the role ``learned``, are what a model is trained to write. Takes conv_id, place
    (any orderable type), role and text; ties go by role and text, and NULLs count as empty.
    """
    role, text = (F.coalesce(F.col(x), F.lit("")) for x in ("role", "text"))
    message = F.struct("place", role.alias("role"), text.alias("text"))
    chats = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(message)).alias("messages"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def segments(m: Column) -> Column:
        header = F.concat(F.lit(template.begin), template.escape(m["role"]), F.lit(template.middle))
        return F.array(segment(header, F.lit(False)), segment(template.escape(m["text"]), m["role"] == learned), segment(F.lit(template.end), F.lit(False)))

    return chats.select("conv_id", F.flatten(F.transform("messages", segments)).alias("segments"))


def chat_report(chats: DataFrame, template: Template = Template()) -> DataFrame:
    """Reads formatted chats back: conv_id, n_turns and turns_sha256 (of the turns in them),
    loss_chars and loss_sha256 (of the text to learn, without escapes) and formatted_chars."""
    formatted = chats.select(
        "conv_id", F.array_join("segments.text", "").alias("formatted"),
        F.array_join(F.transform(F.filter("segments", lambda x: x["loss"]), lambda x: template.unescape(x["text"])), "").alias("loss"))
    turns = formatted.withColumn("turns", template.read(F.col("formatted")))
    lines = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
