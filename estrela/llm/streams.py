"""Reading sorted partitions group by group, with one group in memory at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Yield one table per run of equal ``keys`` in a stream sorted by them.

    A run may span record batches.  Used after ``repartition(keys)`` and
    ``sortWithinPartitions(keys)``, where a call per group would cost more than
    the work inside it.
    """
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        cuts = _run_starts(table, keys)
        if held and _same_key(held[-1], table, keys):
            held.append(table.slice(0, cuts[1]))
        else:
            if held:
                yield pa.concat_tables(held)
            held = [table.slice(0, cuts[1])]
        for start, stop in zip(cuts[1:-1], cuts[2:]):
            yield pa.concat_tables(held)
            held = [table.slice(start, stop - start)]
    if held:
        yield pa.concat_tables(held)


def _run_starts(table: pa.Table, keys: list[str]) -> list[int]:
    """Row numbers where a run of equal keys starts, and the number of rows."""
    changed = None
    for key in keys:
        column = table[key].combine_chunks()
        before, after = column.slice(0, len(column) - 1), column.slice(1)
        same = pc.fill_null(pc.equal(before, after), False)
        same = pc.or_(same, pc.and_(pc.is_null(before), pc.is_null(after)))
        changed = pc.invert(same) if changed is None else pc.or_(changed, pc.invert(same))
    at = pc.indices_nonzero(changed).to_numpy().astype(int) + 1
    return [0, *at.tolist(), table.num_rows]


def _same_key(last: pa.Table, table: pa.Table, keys: list[str]) -> bool:
    end = last.num_rows - 1
    return all(last[k][end].as_py() == table[k][0].as_py() for k in keys)
