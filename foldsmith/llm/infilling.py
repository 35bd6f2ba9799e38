"""The fill-in-the-middle (FIM) transformation (Bavarian et al., 2022), using piece tables.

A document starts as a single piece spanning its text. Two split points divide it into a prefix, a
middle and a suffix, and three more pieces reference a buffer of sentinels. A *form* (PSM or SPM) is
a permutation of the six pieces that moves the middle to the end. To restore a text, the output is
parsed into pieces and the inverse permutation is applied. Rows are independent, so no shuffle is
needed.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    conv,
    exists,
    forall,
    least,
    left,
    length,
    lit,
    octet_length,
    sha2,
    struct,
    substring,
    substring_index,
    when,
)

from foldsmith.functions.names import quoted
from foldsmith.llm.frames import let
from foldsmith.llm.piece_table import (
    invert_permutation,
    permute_pieces,
    make_piece,
    render_text,
    split,
    streamed_sha256,
)
from foldsmith.session import ship_package

PLAIN, PSM, SPM = "plain", "psm", "spm"
TEXT_BUFFER, SENTINEL_BUFFER = 0, 1
PREFIX, MIDDLE, SUFFIX, PREFIX_MARK, MIDDLE_MARK, SUFFIX_MARK = range(6)
FIM_LAYOUTS = {
    PSM: (PREFIX_MARK, PREFIX, SUFFIX_MARK, SUFFIX, MIDDLE_MARK, MIDDLE),
    SPM: (SUFFIX_MARK, SUFFIX, PREFIX_MARK, PREFIX, MIDDLE_MARK, MIDDLE),
}
HEX_DIGITS_PER_DRAW = 8
# Regex matching the valid split points for each unit. A word includes its trailing whitespace.
BOUNDARY_PATTERNS = {"character": None, "word": r"(?<=\s)(?=\S)", "line": r"(?<=\n)"}


@dataclass(frozen=True)
class FillInMiddle:
    """Applies FIM to ``percent`` of the documents, using SPM order for ``spm_percent`` of those.

    A document's split points and form are derived from the SHA-256 digest of ``<seed>:<id>``, so
    they are deterministic. Split points are sampled uniformly from the boundaries of ``unit``,
    which is ``character``, ``word`` or ``line``. Sentinels must not overlap: none may contain
    another or start with a suffix of another.
    """

    percent: int = 90
    spm_percent: int = 20
    seed: int = 1
    prefix_sentinel: str = "<P>"
    middle_sentinel: str = "<M>"
    suffix_sentinel: str = "<S>"
    unit: str = "character"

    def __post_init__(self):
        if self.unit not in BOUNDARY_PATTERNS:
            raise ValueError(
                f"the unit must be one of {list(BOUNDARY_PATTERNS)}, not {self.unit!r}"
            )
        if not (0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100):
            raise ValueError("percentages must be from 0 to 100")
        has_nested = any(a in b for a, b in itertools.permutations(self.sentinels, 2))
        suffixes = tuple(
            sentinel[i:] for sentinel in self.sentinels for i in range(1, len(sentinel))
        )
        if has_nested or any(
            sentinel.startswith(suffixes) for sentinel in self.sentinels
        ):
            raise ValueError(f"the sentinels {self.sentinels} could overlap in a text")

    @property
    def sentinels(self) -> tuple[str, str, str]:
        """The prefix, middle and suffix sentinels, in that order."""
        return self.prefix_sentinel, self.middle_sentinel, self.suffix_sentinel

    def transform(
        self, docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Apply FIM to each text, adding the ``form``, ``output`` and ``output_sha256`` columns.

        Also adds the text length ``n``, ``prefix_chars`` and ``middle_chars``, all in code points,
        and the output's piece table ``pieces``. Only columns selected downstream are computed.

        A text stays ``plain``, with null ``prefix_chars`` and ``middle_chars``, if it is not
        sampled, is empty or contains a sentinel. Null texts and ids are treated as empty strings.
        Long texts are not truncated and may be split anywhere. Equal split points produce an empty
        middle. Duplicate rows get identical results, and empty input returns an empty DataFrame.
        Input columns with the same names as added columns are overwritten; the rest are preserved.
        """
        ship_package(docs.sparkSession)
        text = coalesce(col(quoted(text_column)).cast("string"), lit(""))
        doc_id = coalesce(col(quoted(id_column)).cast("string"), lit(""))
        digest = sha2(concat(lit(f"{self.seed}:"), doc_id), 256)
        planned_df = docs.withColumn("pieces", self._plan(text, digest))
        plan_fields = ("n", "form", "prefix_chars", "middle_chars")
        planned_df = planned_df.withColumns(
            {name: col("pieces")[name] for name in plan_fields}
        )
        buffers = [text.cast("binary"), lit("".join(self.sentinels).encode())]
        return planned_df.withColumn("pieces", self._arranged(text)).withColumns(
            {
                "output": render_text(col("pieces"), buffers),
                "output_sha256": streamed_sha256(col("pieces"), buffers),
            }
        )

    def restore(
        self,
        examples: DataFrame,
        *,
        output_column: str = "output",
        form_column: str = "form",
    ) -> DataFrame:
        """Invert FIM using only the output and form, adding ``restored`` and ``restored_sha256``.

        Both columns are null if the form is null or unknown, or if the output does not contain that
        form's sentinels in order. A null output is treated as empty. Rows are restored
        independently and without truncation. Input columns with these two names are overwritten;
        the rest are preserved.
        """
        ship_package(examples.sparkSession)
        output = coalesce(col(quoted(output_column)), lit(""))
        form = col(quoted(form_column))
        buffers = [output.cast("binary")]
        table = _select_by_form(
            form,
            _whole_text_piece_table(output),
            lambda order: self._put_back(output, order),
        )
        pieces = col("restored")
        return (
            examples.withColumn("restored", table)
            .withColumn("restored_sha256", streamed_sha256(pieces, buffers))
            .withColumn(
                "restored_sha256", when(pieces.isNotNull(), col("restored_sha256"))
            )
            .withColumn("restored", render_text(pieces, buffers))
        )

    def _plan(self, text: Column, digest: Column) -> Column:
        """Compute a text's length, form and splits from the first four draws of ``digest``."""
        has_sentinel = exists(
            lit(list(self.sentinels)), lambda sentinel: text.contains(sentinel)
        )

        def build_plan(inputs: Column, split_points: Column) -> Column:
            n, draws = inputs["n"], inputs["draws"]
            use_fim = (n > 0) & (draws[2] % 100 < self.percent) & ~inputs["reserved"]
            form = when(~use_fim, PLAIN).when(draws[3] % 100 < self.spm_percent, SPM)
            return struct(
                n.alias("n"),
                form.otherwise(PSM).alias("form"),
                when(use_fim, least(split_points[0], split_points[1])).alias(
                    "prefix_chars"
                ),
                when(use_fim, F.abs(split_points[0] - split_points[1])).alias(
                    "middle_chars"
                ),
            )

        plan_inputs = struct(
            length(text).cast("bigint").alias("n"),
            let(digest, _draws_from_digest).alias("draws"),
            has_sentinel.alias("reserved"),
        )
        return let(
            plan_inputs,
            lambda inputs: let(
                self._cuts(text, inputs), lambda points: build_plan(inputs, points)
            ),
        )

    def _cuts(self, text: Column, plan_inputs: Column) -> Column:
        """Return the code point offsets of the split points selected by the first two draws."""
        draws = [plan_inputs["draws"][i] for i in range(2)]
        if not (boundary_pattern := BOUNDARY_PATTERNS[self.unit]):
            return array(*(draw % (plan_inputs["n"] + 1) for draw in draws))

        def compute_offsets(units: Column) -> Column:
            unit_counts = ((draw % (F.size(units) + 1)).cast("int") for draw in draws)
            return array(
                *(length(array_join(F.slice(units, 1, n), "")) for n in unit_counts)
            )

        return let(array_remove(F.split(text, boundary_pattern), ""), compute_offsets)

    def _arranged(self, text: Column) -> Column:
        """Build the output piece table from ``form``, ``prefix_chars`` and ``middle_chars``."""
        prefix_chars, middle_chars = (
            col(name).cast("int") for name in ("prefix_chars", "middle_chars")
        )
        byte_lengths = struct(
            octet_length(left(text, prefix_chars)).alias("prefix"),
            octet_length(substring(text, prefix_chars + 1, middle_chars)).alias(
                "middle"
            ),
        )
        sizes = [len(sentinel.encode()) for sentinel in self.sentinels]
        starts = itertools.accumulate(sizes, initial=0)
        sentinel_pieces = array(
            *(make_piece(SENTINEL_BUFFER, *span) for span in zip(starts, sizes))
        )

        def split_text(lengths: Column) -> Column:
            prefix_and_rest = split(_whole_text_piece_table(text), 0, lengths["prefix"])
            return let(
                prefix_and_rest, lambda table: split(table, 1, lengths["middle"])
            )

        def apply_layout(table: Column) -> Column:
            return _select_by_form(
                col("form"),
                _whole_text_piece_table(text),
                lambda o: permute_pieces(table, lit(list(o))),
            )

        return let(concat(let(byte_lengths, split_text), sentinel_pieces), apply_layout)

    def _put_back(self, output: Column, order: Sequence[int]) -> Column:
        """Return the prefix, middle and suffix pieces of an output laid out in ``order``."""
        sentinels = [self.sentinels[mark - PREFIX_MARK] for mark in order[::2]]
        sizes = [len(sentinel.encode()) for sentinel in sentinels]
        starts = [
            octet_length(substring_index(output, sentinel, 1)) for sentinel in sentinels
        ]

        def build_piece_table(offsets: Column) -> Column:
            pieces = []
            for i, size in enumerate(sizes):
                pieces.append(make_piece(TEXT_BUFFER, offsets[i], size))
                segment_start = offsets[i] + size
                pieces.append(
                    make_piece(
                        TEXT_BUFFER, segment_start, offsets[i + 1] - segment_start
                    )
                )
            return array(*pieces)

        def restore_order(table: Column) -> Column:
            is_valid = (table[0]["start"] == 0) & forall(
                table, lambda piece: piece["length"] >= 0
            )
            return when(
                is_valid,
                permute_pieces(table, lit(invert_permutation(order)[:PREFIX_MARK])),
            )

        return let(
            let(array(*starts, octet_length(output)), build_piece_table), restore_order
        )


def _draws_from_digest(digest: Column) -> Column:
    starts = range(1, 4 * HEX_DIGITS_PER_DRAW, HEX_DIGITS_PER_DRAW)
    hex_chunks = (substring(digest, start, HEX_DIGITS_PER_DRAW) for start in starts)
    return array(*(conv(chunk, 16, 10).cast("bigint") for chunk in hex_chunks))


def _whole_text_piece_table(text: Column) -> Column:
    return array(make_piece(TEXT_BUFFER, 0, octet_length(text)))


def _select_by_form(
    form: Column, plain_table: Column, build_table: Callable[[Sequence[int]], Column]
) -> Column:
    case_expr = when(form == PLAIN, plain_table)
    for name, order in FIM_LAYOUTS.items():
        case_expr = case_expr.when(form == name, build_table(order))
    return case_expr
