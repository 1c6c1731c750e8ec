"""Document fingerprints for diffing versions, based on invertible Bloom lookup tables (IBLTs).

Each paragraph digest is inserted into one cell in each of three subtables (Goodrich and
Mitzenmacher, 2011). Subtracting two versions' tables cancels their shared digests. The result is
decoded by peeling: a pure cell holds exactly one digest, and removing that digest from its other
cells exposes more pure cells. If peeling stalls, the difference exceeds the table's capacity and
decoding is retried with a larger table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    flatten,
    forall,
    lit,
    pmod,
    raise_error,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from shelflog.llm.columns import (
    PassthroughColumns,
    let,
    strip_whitespace,
    text_or_empty,
)

# Cells per subtable. Usually enough to decode a dozen changed paragraphs.
DEFAULT_WIDTH = 8

_NUM_SUBTABLES = 3
_GROWTH_FACTOR = 4
# Enough to grow the table beyond the size of any text that Spark can hold.
_MAX_RETRIES = 13
# A lightly loaded table decodes in a few passes; past this limit it is retried as if overloaded.
_PEELING_PASSES = 24
_ENTRIES_SCHEMA = "array<struct<digest: long, sign: int>>"


def add_fingerprints(docs: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add a ``sketch`` of each ``text`` (see `build_sketch`) and its serialized ``fingerprint``.

    Identical texts have identical fingerprints, whose size is independent of text length. Null,
    empty and blank texts all get the fingerprint of zero paragraphs. Rows are processed
    independently: other columns have no effect, duplicates are preserved, and empty input returns
    an empty result.
    """

    def build_result(sketch: Column) -> Column:
        return struct(
            sketch.alias("sketch"), serialize_sketch(sketch).alias("fingerprint")
        )

    return PassthroughColumns(docs, "text").with_fields(
        let(build_sketch(text_or_empty(), width), build_result)
    )


def compare_versions(
    versions: DataFrame, old_col: str, new_col: str, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Compare two text columns and add the `diff_sketches` fields. Nulls are treated as empty."""
    sketches = array(
        *[build_sketch(text_or_empty(name), width) for name in (old_col, new_col)]
    )
    diff = let(sketches, lambda pair: diff_sketches(pair[0], pair[1]))
    return PassthroughColumns(versions, old_col, new_col).with_fields(diff)


def compare_fingerprints(versions: DataFrame, old_col: str, new_col: str) -> DataFrame:
    """Compare two columns of stored, equal-width fingerprints without reading the texts.

    Adds ``solved`` and the sorted digests of the ``removed`` and ``added`` paragraphs. Both arrays
    are null when ``solved`` is false: the change is too large for the width, the widths differ, or
    a fingerprint is null. Only those rows need to fall back to `compare_versions` on their texts.
    """

    def build_result(decoded: Column) -> Column:
        solved = coalesce(decoded["solved"], lit(False))
        removed, added = (
            when(solved, _digests_with_sign(decoded["found"], sign)) for sign in (1, -1)
        )
        return struct(
            solved.alias("solved"), removed.alias("removed"), added.alias("added")
        )

    def decode_diff(pair: Column) -> Column:
        return when(
            size(pair[0]) == size(pair[1]), _peel(_subtract_tables(pair[0], pair[1]))
        )

    tables = array(_parse_fingerprint(col(old_col)), _parse_fingerprint(col(new_col)))
    return PassthroughColumns(versions, old_col, new_col).with_fields(
        let(let(tables, decode_diff), build_result)
    )


def paragraph_digest(paragraph: Column) -> Column:
    return xxhash64(strip_whitespace(paragraph))


def build_sketch(text: Column, width: int = DEFAULT_WIDTH) -> Column:
    """Return a struct of the text's IBLT ``table`` and the ``digests`` needed to resize it.

    Each non-blank line is a paragraph. Paragraph order and duplicates are ignored.
    """
    if width < 1:
        raise ValueError("width must be at least 1")

    def make_sketch(digests: Column) -> Column:
        table = _table(_make_entries(digests), lit(width))
        return struct(table.alias("table"), digests.alias("digests"))

    paragraphs = F.filter(split(text, "\n"), lambda line: strip_whitespace(line) != "")
    return let(array_distinct(transform(paragraphs, paragraph_digest)), make_sketch)


def serialize_sketch(sketch: Column) -> Column:
    """Serialize a sketch's table as comma-separated, hexadecimal ``count:digests:checks`` cells."""

    def serialize_cell(cell: Column) -> Column:
        return concat_ws(
            ":", *[F.hex(cell[name]) for name in ("count", "digests", "checks")]
        )

    return array_join(transform(sketch["table"], serialize_cell), ",")


def diff_sketches(old: Column, new: Column) -> Column:
    """Compute the difference between two equal-width sketches, which should be plain columns.

    Returns a struct with the sorted digests of the ``removed`` and ``added`` paragraphs, the
    number of ``cells`` in the table that decoded successfully, and ``likeness``: the Jaccard
    similarity of the two paragraph sets, or 1 if both are empty.
    """

    def try_decode(previous: Column, scale: Column) -> Column:
        width = (size(old["table"]) / _NUM_SUBTABLES).cast("int") * scale

        def resize(sketch: Column) -> Column:
            rebuilt = _table(_make_entries(sketch["digests"]), width)
            return when(scale == 1, sketch["table"]).otherwise(rebuilt)

        return when(previous["solved"], previous).otherwise(
            _peel(_subtract_tables(resize(old), resize(new)))
        )

    def build_result(decoded: Column) -> Column:
        removed = _digests_with_sign(decoded["found"], 1)
        added = _digests_with_sign(decoded["found"], -1)
        old_count = size(old["digests"])
        jaccard = try_divide(old_count - size(removed), old_count + size(added))
        result = struct(
            removed.alias("removed"),
            added.alias("added"),
            decoded["cells"].alias("cells"),
            coalesce(jaccard, lit(1.0)).alias("likeness"),
        )
        return when(decoded["solved"], result).otherwise(raise_error("no table peeled"))

    scales = lit([_GROWTH_FACTOR**retry for retry in range(_MAX_RETRIES + 1)])
    initial_result = _make_decode_result(
        lit(False), array().cast(_ENTRIES_SCHEMA), lit(0)
    )
    return aggregate(scales, initial_result, try_decode, build_result)


def _parse_fingerprint(fingerprint: Column) -> Column:
    """Parse the output of `serialize_sketch` back into a table."""

    def parse_cell(cell: Column) -> Column:
        # A negative target base makes conv interpret the 64 bits as a signed integer.
        count, *xor_sums = (
            conv(split(cell, ":")[i], 16, -10).cast("long") for i in range(3)
        )
        return _make_cell(count.cast("int"), *xor_sums)

    return transform(split(fingerprint, ","), parse_cell)


def _digests_with_sign(entries: Column, sign: int) -> Column:
    return sort_array(F.filter(entries, lambda entry: entry["sign"] == sign)["digest"])


def _make_entries(digests: Column) -> Column:
    return transform(digests, lambda digest: _make_entry(digest, lit(1)))


def _make_entry(digest: Column, sign: Column) -> Column:
    return struct(digest.alias("digest"), sign.alias("sign"))


def _make_cell(count: Column, digest_xor: Column, checksum_xor: Column) -> Column:
    return struct(
        count.alias("count"), digest_xor.alias("digests"), checksum_xor.alias("checks")
    )


def _empty_cell() -> Column:
    return _make_cell(lit(0), lit(0).cast("long"), lit(0).cast("long"))


def _make_decode_result(solved: Column, recovered: Column, num_cells: Column) -> Column:
    return struct(
        solved.alias("solved"), recovered.alias("found"), num_cells.alias("cells")
    )


def _digest_checksum(digest: Column) -> Column:
    return shiftrightunsigned(xxhash64(digest), 32)


def _table(entries: Column, width: Column) -> Column:
    """Build the IBLT cell array for the given entries.

    Each assignment of an entry to a cell is packed into a sort key holding the cell index and the
    entry's 1-based position. Every cell also has a sentinel key with position 0. Sorting places a
    cell's entries right after its sentinel, so the cost scales with entries plus cells rather
    than their product.
    """
    position_bits = 32
    position_mask = (1 << position_bits) - 1

    def make_sentinel(cell_index: Column) -> Column:
        return shiftleft(cell_index.cast("long"), position_bits)

    def make_sort_keys(entry: Column, entry_index: Column) -> Column:
        cell_indices = [
            width * subtable + pmod(xxhash64(entry["digest"], lit(subtable)), width)
            for subtable in range(_NUM_SUBTABLES)
        ]
        return array(
            *[
                make_sentinel(cell_index) + entry_index + 1
                for cell_index in cell_indices
            ]
        )

    def populate_table(entries: Column, sorted_keys: Column) -> Column:
        def insert_entry(cell: Column, key: Column) -> Column:
            entry = element_at(entries, key.bitwiseAND(position_mask).cast("int"))
            return _make_cell(
                cell["count"] + entry["sign"],
                cell["digests"].bitwiseXOR(entry["digest"]),
                cell["checks"].bitwiseXOR(_digest_checksum(entry["digest"])),
            )

        def build_cell(start: Column, end: Column) -> Column:
            cell = aggregate(
                F.slice(sorted_keys, start + 2, end - start - 1),
                _empty_cell(),
                insert_entry,
            )
            return when(end - start == 1, _empty_cell()).otherwise(cell)

        def build_cells(starts: Column) -> Column:
            num_cells = width * _NUM_SUBTABLES
            return zip_with(
                F.slice(starts, 1, num_cells), F.slice(starts, 2, num_cells), build_cell
            )

        indices = sequence(lit(0), size(sorted_keys) - 1)
        return let(
            F.filter(indices, lambda i: sorted_keys[i].bitwiseAND(position_mask) == 0),
            build_cells,
        )

    def build_table(entries: Column) -> Column:
        sentinels = sequence(
            make_sentinel(lit(0)),
            make_sentinel(width * _NUM_SUBTABLES),
            make_sentinel(lit(1)),
        )
        sorted_keys = sort_array(
            concat(sentinels, flatten(transform(entries, make_sort_keys)))
        )
        return let(sorted_keys, lambda keys: populate_table(entries, keys))

    return let(entries, build_table)


def _subtract_tables(table: Column, other: Column) -> Column:
    def subtract_cells(left: Column, right: Column) -> Column:
        xor_sums = [
            left[name].bitwiseXOR(right[name]) for name in ("digests", "checks")
        ]
        return _make_cell(left["count"] - right["count"], *xor_sums)

    return zip_with(table, other, subtract_cells)


def _peel(table: Column) -> Column:
    """Decode an IBLT by removing entries in pure cells until none remain or the pass limit is hit."""

    def make_state(table: Column, recovered: Column) -> Column:
        def is_pure(cell: Column) -> Column:
            return (F.abs(cell["count"]) == 1) & (
                cell["checks"] == _digest_checksum(cell["digests"])
            )

        def extract_entries(cells: Column) -> Column:
            def extract_by_sign(sign: int) -> Column:
                digests = F.filter(cells, lambda cell: cell["count"] == sign)["digests"]
                return transform(
                    array_distinct(digests), lambda d: _make_entry(d, lit(sign))
                )

            return concat(extract_by_sign(1), extract_by_sign(-1))

        def build_struct(cells: Column) -> Column:
            pure_entries = let(F.filter(cells, is_pure), extract_entries)
            return struct(
                cells.alias("table"),
                pure_entries.alias("alone"),
                recovered.alias("found"),
            )

        return let(table, build_struct)

    def peel_once(state: Column, _: Column) -> Column:
        width = (size(state["table"]) / _NUM_SUBTABLES).cast("int")
        residual = _subtract_tables(state["table"], _table(state["alone"], width))
        next_state = make_state(residual, concat(state["found"], state["alone"]))
        return when(size(state["alone"]) == 0, state).otherwise(next_state)

    def build_result(state: Column) -> Column:
        solved = forall(state["table"], lambda cell: cell == _empty_cell())
        return _make_decode_result(solved, state["found"], size(state["table"]))

    passes = sequence(lit(1), lit(_PEELING_PASSES))
    return aggregate(
        passes,
        make_state(table, array().cast(_ENTRIES_SCHEMA)),
        peel_once,
        build_result,
    )
