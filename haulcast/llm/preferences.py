"""Convert chosen and rejected conversation pairs into preference training examples using only Spark built-ins."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulcast.errors import InputError

_SIDES = ("chosen", "rejected")
# Per-turn storage overhead within a row, excluding the role and text.
_TURN_BYTES = 40


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``start``, role, newline, text, ``end``, newline. Defaults to ChatML."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"

    def render(self, turns: Column) -> Column:
        """Render the turns as a single string."""
        return F.concat_ws(
            "",
            F.transform(turns, lambda turn: F.concat(*self._parts(turn), F.lit("\n"))),
        )

    def mask(self, turns: Column) -> Column:
        """Build a per-character loss mask for :meth:`render`: 1 for the trained role's text and end marker, else 0."""

        def build_turn_mask(turn: Column) -> Column:
            header, body = self._parts(turn)
            mask_bit = F.when(turn["role"] == self.trained_role, "1").otherwise("0")
            return F.concat(
                F.repeat(F.lit("0"), F.length(header)),
                F.repeat(mask_bit, F.length(body)),
                F.lit("0"),
            )

        return F.concat_ws("", F.transform(turns, build_turn_mask))

    def _parts(self, turn: Column) -> tuple[Column, Column]:
        header = F.concat(F.lit(self.start), self._defused(turn["role"]), F.lit("\n"))
        return header, F.concat(self._defused(turn["text"]), F.lit(self.end))

    def _defused(self, text: Column) -> Column:
        """Escape embedded markers with a space after their first character to prevent turn injection."""
        for marker in (self.start, self.end):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}"))
        return text


def format_preferences(
    pairs: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render each pair's common prefix of turns as the prompt, and the remaining turns as two masked completions.

    ``chosen`` and ``rejected`` are arrays of turns with ``role`` and ``text``. Null arrays and null text are treated
    as empty, and a null role becomes ``template.unknown_role``. Rows are formatted independently, with no truncation,
    shuffle or deduplication. Other columns pass through unless an output column has the same name.

    The two arrays are replaced by ``n_prompt_turns``, ``prompt``, ``chosen_completion``, ``chosen_mask``,
    ``rejected_completion``, ``rejected_mask`` and ``status``. The status is ``identical`` if both sides are equal,
    ``no_response`` if either completion lacks the trained role, ``no_prompt`` if the prefix is empty, else ``ok``.
    """
    normalised_pairs = pairs.withColumns(
        {side: _normalize_turns(F.col(side), template) for side in _SIDES}
    )
    matches = F.zip_with(*_SIDES, lambda chosen, rejected: chosen.eqNullSafe(rejected))
    with_prompt_length = normalised_pairs.withColumn(
        "n_prompt_turns",
        (F.array_position(F.array_append(matches, False), False) - 1).cast("int"),
    )

    n_prompt_turns = F.col("n_prompt_turns")
    output_cols = {"prompt": template.render(F.slice("chosen", 1, n_prompt_turns))}
    has_response = []
    for side in _SIDES:
        completion = F.slice(side, n_prompt_turns + 1, F.size(side) - n_prompt_turns)
        output_cols |= {
            f"{side}_completion": template.render(completion),
            f"{side}_mask": template.mask(completion),
        }
        has_response.append(F.array_contains(completion["role"], template.trained_role))
    output_cols["status"] = (
        F.when(n_prompt_turns == F.greatest(*map(F.size, _SIDES)), "identical")
        .when(~(has_response[0] & has_response[1]), "no_response")
        .when(n_prompt_turns == 0, "no_prompt")
        .otherwise("ok")
    )
    return with_prompt_length.withColumns(output_cols).drop(*_SIDES)


def collect_turns(df: DataFrame, max_bytes: int = 64 << 20) -> DataFrame:
    """Group ``conv_id``, ``turn``, ``role`` and ``text`` rows into one row per conversation with ordered ``turns``.

    Rows are deduplicated, including map-side before the only shuffle of the text. Ties on ``turn`` are broken by role
    and text, with nulls first. A row with a null ``conv_id`` becomes its own conversation, since it has no key to
    group on. Other columns are ignored, and empty input produces empty output.

    Each conversation is one training example, so it must fit in a single row. Sizes are checked first, and a
    conversation larger than ``max_bytes`` raises :class:`InputError` before any text is aggregated.
    """
    messages = df.select("conv_id", F.struct("turn", "role", "text").alias("said"))
    size = F.expr(
        f"{_TURN_BYTES} + nvl(octet_length(said.role), 0) + nvl(octet_length(said.text), 0) AS size"
    )
    sizes = (
        messages.filter("conv_id IS NOT NULL")
        .select("conv_id", F.xxhash64("said"), size)
        .distinct()
    )
    oversized = (
        sizes.groupBy("conv_id")
        .agg(F.sum("size").alias("size"))
        .filter(F.col("size") > max_bytes)
    )
    if violation := oversized.agg(F.min(F.struct("conv_id", "size"))).first()[0]:
        raise InputError(
            f"Conversation {violation.conv_id} takes {violation.size} bytes, more than max_bytes = {max_bytes}."
        )
    fallback_key = F.when(F.col("conv_id").isNull(), F.col("said"))
    turns = F.transform(
        F.sort_array(F.collect_set("said")), lambda message: message.dropFields("turn")
    )
    return (
        messages.groupBy("conv_id", fallback_key.alias("loner"))
        .agg(turns.alias("turns"))
        .drop("loner")
    )


def _normalize_turns(turns: Column, template: ChatTemplate) -> Column:
    def fill_nulls(turn: Column) -> Column:
        role = F.coalesce(turn["role"], F.lit(template.unknown_role))
        return F.struct(
            role.alias("role"), F.coalesce(turn["text"], F.lit("")).alias("text")
        )

    return F.coalesce(F.transform(turns, fill_nulls), F.array())
