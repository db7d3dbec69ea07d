"""Document fingerprints that subtract: what differs between two versions can be read back.

A text is cut into paragraphs, and those into sentences; each piece has a digest. The
fingerprint is an invertible Bloom lookup table: every digest is added to three cells,
each of which holds a count, the exclusive or of its digests and that of their check
hashes. Subtracting the tables of two versions leaves the digests that only one of them
has. A cell with a single digest left gives it away; taking it out of its other cells
frees more, until nothing is left. If some remain, the table was too small for the
difference. The digests are then dealt by their bits to four parts with a table each, and
so on for every part that is still too small: the number of cells grows with the
difference, and every digest of texts of any length counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cells of a table, which is also the stored fingerprint.
CELLS = 12
#: Times that a table is searched for single digests before it counts as too small.
SEARCHES = 5

_CELL = "named_struct('n', {0}, 'd', {1}, 'c', {2})"


def _item(digest: str, n: str) -> str:
    """A digest with its check hash and, as bits, the three cells that it belongs to."""
    third = CELLS // 3
    places = " | ".join(f"shiftleft(1L, cast(pmod(xxhash64({digest}, {k}), {third}) as int) + {k * third})" for k in range(3))
    return f"named_struct('n', {n}, 'd', {digest}, 'c', xxhash64({digest}, 7), 'at', {places})"


def _table(items: str) -> str:
    """The table of an array of items, as an array of cells."""
    added = _CELL.format("s.n + x.n", "s.d ^ x.d", "s.c ^ x.c")
    return (f"aggregate(array({items}), cast(null as array<struct<n:bigint,d:bigint,c:bigint>>), (_, items) -> "
            f"transform(sequence(0, {CELLS - 1}), i -> aggregate(filter(items, x -> (x.at & shiftleft(1L, i)) <> 0), "
            f"{_CELL.format('0L', '0L', '0L')}, (s, x) -> {added})))")


def _peeled(cells: str) -> str:
    """The digests in a table, each with the side that has it (1 or -1), or null if the table is too small."""
    single = (f"array_distinct(transform(filter(s.cells, c -> abs(c.n) = 1 and c.c = xxhash64(c.d, 7)), "
              f"c -> {_item('c.d', 'c.n')}))")
    taken = _CELL.format("t.n - x.n", "t.d ^ x.d", "t.c ^ x.c")
    step = (f"if(s.stuck, s, aggregate(array({single}), s, (s, found) -> named_struct("
            f"'cells', if(size(found) = 0, s.cells, transform(s.cells, (cell, i) -> aggregate("
            f"filter(found, x -> (x.at & shiftleft(1L, i)) <> 0), cell, (t, x) -> {taken}))), "
            "'seen', concat(s.seen, transform(found, x -> named_struct('side', x.n, 'digest', x.d))), "
            "'stuck', size(found) = 0)))")
    return (f"aggregate(sequence(1, {SEARCHES}), named_struct('cells', {cells}, 'seen', "
            f"cast(array() as array<struct<side:bigint,digest:bigint>>), 'stuck', false), (s, _) -> {step}, "
            "s -> if(forall(s.cells, c -> c.n = 0 and c.d = 0 and c.c = 0), s.seen, null))")


def _difference(left: str, right: str) -> str:
    """The digests that only one of two arrays has, each with its side. The sum of one array's
    table and the other's with negative counts is the difference of their tables."""
    items = f"concat(transform({left}, x -> {_item('x', '1L')}), transform({right}, x -> {_item('x', '-1L')}))"
    tried = f"transform(s.open, part -> named_struct('part', part, 'got', {_peeled(_table('part'))}))"
    parts = "transform(sequence(0, 3), q -> filter(p.part, x -> (shiftright(x.d, 2 * k) & 3) = q))"
    step = (f"if(size(s.open) = 0, s, aggregate(array({tried}), s, (s, tried) -> named_struct("
            f"'open', flatten(transform(filter(tried, p -> p.got is null), p -> {parts})), "
            "'found', concat(s.found, flatten(transform(filter(tried, p -> p.got is not null), p -> p.got))))))")
    # 32 pairs of bits tell any two digests apart
    return (f"aggregate(sequence(0, 32), named_struct('open', array({items}), "
            f"'found', cast(array() as array<struct<side:bigint,digest:bigint>>)), (s, k) -> {step}, s -> s.found)")


def digests(text: Column) -> Column:
    """The distinct digests of a text's sentences, paragraph by paragraph; null counts as empty."""
    pieces = F.filter(F.split(F.coalesce(text, F.lit("")), r"\n+|(?<=[.!?]) +"), lambda piece: piece != "")
    return F.array_distinct(F.transform(pieces, lambda piece: F.xxhash64(piece)))


def with_fingerprint(docs: DataFrame, digest_col: str, out_col: str) -> DataFrame:
    """Adds the stored fingerprint of a column of digests, in hexadecimal, cell by cell."""
    cells = _table(f"transform({digest_col}, x -> {_item('x', '1L')})")
    return docs.withColumn(out_col, F.expr(
        f"array_join(transform({cells}, c -> concat(hex(c.n), '.', hex(c.d), '.', hex(c.c))), ' ')"))


def with_likeness(docs: DataFrame, left_col: str, right_col: str, out_col: str) -> DataFrame:
    """Adds the likeness of two texts from their columns of digests: the share of pieces
    they have in common, 1 for equal sets and 0 for sets without a common piece.

    Two texts without pieces are alike."""
    both = f"(size({left_col}) + size({right_col}))"
    docs = docs.withColumn("_differ", F.expr(f"size({_difference(left_col, right_col)})"))
    return docs.withColumn(out_col, F.expr(
        f"if({both} = 0, 1D, ({both} - _differ) / cast({both} + _differ as double))")).drop("_differ")
