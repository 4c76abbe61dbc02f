"""Build training examples from conversations: one per reply, with all earlier turns as context.

The loss mask covers only the reply, so each reply is trained on exactly once. Implemented entirely
with built-in Spark functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kith.llm.expressions import index_range, let, or_empty, prefix_scan


@dataclass(frozen=True)
class ChatTemplate:
    r"""Template that formats each turn as ``opening + role + divider + text + closing``.

    These delimiters and the ``reserved`` strings are control strings. Inside roles and text they
    are escaped with a backslash after the first character: ``</s>`` becomes ``<\/s>``. Already
    escaped occurrences get another backslash, so escaping is reversible. Other text is unchanged.
    """

    opening: str = "<s>"
    divider: str = "<|text|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self):
        forbidden_chars = {"\\", *(control[:1] for control in self._controls)}
        if any(
            len(c) < 2 or c[0] == "\\" or forbidden_chars & set(c[1:])
            for c in self._controls
        ):
            raise ValueError(
                "a control string needs two characters and no backslash, "
                "and the first character of one may not occur inside any"
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return (self.opening, self.divider, self.closing, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Make a text free of control strings."""
        patterns = (
            rf"{re.escape(c[0])}(?=\\*+{re.escape(c[1:])})" for c in self._controls
        )
        return F.regexp_replace(text, "|".join(patterns), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Undo :meth:`escape`."""
        patterns = (
            rf"(?<={re.escape(c[0])}\\)(?=\\*+{re.escape(c[1:])})"
            for c in self._controls
        )
        return F.regexp_replace(text, rf"\\(?:{'|'.join(patterns)})", "")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of ``role, text`` structs."""

        def parse_turn(parts: Column) -> Column:
            role = self.unescape(F.substr(parts[0], F.lit(len(self.opening) + 1)))
            return F.struct(role.alias("role"), self.unescape(parts[1]).alias("text"))

        closing = re.escape(self.closing)
        divider = re.escape(self.divider)
        turns = F.array_remove(F.split(formatted, closing), "")
        return F.transform(
            turns, lambda turn: let(F.split(turn, divider, 2), parse_turn)
        )


def expand_replies(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trainable_role: str = "assistant",
    examples_per_task: int = 32,
) -> DataFrame:
    """Expand ``conv_id, turn, role, text`` rows into one training example per reply.

    Returns ``conv_id``, ``example`` (zero-based), ``is_last``, the formatted ``text``, and the loss
    mask as ``loss_start, loss_end`` (zero-based code point offsets, end exclusive). Turns after the
    last reply produce one extra example with an empty mask, so the last example always contains the
    full conversation.

    Rows are ordered by turn (nulls last), then by role and text. Duplicate rows are kept as
    separate turns. A null role or text is treated as empty, and rows with a null id form one
    conversation. Other columns are ignored.

    Each conversation must fit in a single row, as must its last example. Output size is quadratic
    in conversation length, so examples are repartitioned in batches of ``examples_per_task``.
    """
    role = template.escape(or_empty("role"))
    body = template.escape(or_empty("text"))
    turn_struct = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        or_empty("role").alias("role"),
        body.alias("body"),
        F.concat(F.lit(template.opening), role, F.lit(template.divider)).alias("head"),
    )
    grouped_df = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn_struct)).alias("turns")
    )
    closing = F.lit(template.closing)
    turn_texts = F.transform(
        "turns", lambda turn: F.concat(turn.head, turn.body, closing)
    )
    masks = let(
        prefix_scan(
            F.transform(turn_texts, lambda text: F.length(text)), lambda a, b: a + b
        ),
        lambda ends: _build_loss_masks(
            F.col("turns"), ends, trainable_role, len(template.closing)
        ),
    )
    formatted_df = grouped_df.select(
        "conv_id", F.concat_ws("", turn_texts).alias("text"), masks.alias("masks")
    )

    batches = F.transform(
        index_range(F.ceil(F.size("masks") / examples_per_task).cast("int")),
        lambda batch_idx: F.slice(
            "masks", batch_idx * examples_per_task + 1, examples_per_task
        ),
    )
    batched_df = formatted_df.select(
        "conv_id", "text", F.posexplode(batches).alias("run", "masks")
    )
    examples = batched_df.repartition("conv_id", "run").select(
        "conv_id", "text", "run", F.posexplode("masks").alias("place", "mask")
    )
    return examples.select(
        "conv_id",
        (F.col("run") * examples_per_task + F.col("place")).alias("example"),
        "mask.is_last",
        F.left("text", "mask.end").alias("text"),
        "mask.loss_start",
        "mask.loss_end",
    )


def _build_loss_masks(
    turns: Column, ends: Column, trainable_role: str, closing_len: int
) -> Column:
    """Return the end offset and trainable character span of each turn that ends an example."""

    def build_mask(turn: Column, idx: Column) -> Column:
        is_reply = turn.role == trainable_role
        is_last = idx == F.size(ends) - 1
        loss_end = ends[idx] - closing_len
        loss_start = loss_end - F.when(is_reply, F.length(turn.body)).otherwise(0)
        mask = F.struct(
            is_last.alias("is_last"),
            ends[idx].alias("end"),
            loss_start.alias("loss_start"),
            loss_end.alias("loss_end"),
        )
        return F.when(is_reply | is_last, mask)

    return F.array_compact(F.transform(turns, build_mask))


def audit_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    r"""Compute counts and checksums for reconciling examples with their source conversations.

    Returns, per ``conv_id``: ``n_turns`` and ``turns_sha256`` (over ``role \n text \n`` per turn)
    parsed from the last example; ``loss_chars`` and ``loss_sha256`` of all text in the loss masks,
    unescaped and in order; the total ``formatted_chars`` of all examples; and ``n_examples``.
    """
    loss_text = F.expr("substr(text, loss_start + 1, loss_end - loss_start)")

    def hash_turns(turns: Column) -> Column:
        newline = F.lit("\n")
        lines = F.transform(
            turns, lambda turn: F.concat(turn.role, newline, turn.text, newline)
        )
        return F.struct(
            F.size(turns).cast("long").alias("n_turns"),
            F.sha2(F.concat_ws("", lines), 256).alias("turns_sha256"),
        )

    reply = F.struct("example", template.unescape(loss_text).alias("text"))
    summary_df = examples.groupBy("conv_id").agg(
        F.max(
            F.when(F.col("is_last"), let(template.parse(F.col("text")), hash_turns))
        ).alias("digest"),
        F.concat_ws("", F.sort_array(F.collect_list(reply)).text).alias("trained"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    return summary_df.select(
        "conv_id",
        "digest.*",
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )
