"""Reconstruct successive document versions from Arrow batches of sorted, parsed writes.

Field values are never decoded here: a version is a list of indices that Arrow uses to copy its fields.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ABSENT = -1
# Small updates to a large document produce far more output than input, so the output is rebatched by size.
_BATCH_BYTES = 16 * 1024 * 1024


def assemble_versions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each row's ``document`` with the full document as of that row, and drop ``patched_names``.

    A row with non-null ``patched_names`` resets the document and lists the fields written by the rows up to the next
    reset. Their ``document`` is a patch. In each version, patched fields follow the untouched ones in the listed order.
    """
    untouched, patched, entries = {}, {}, None
    for batch in batches:
        writes, name_lists, rows = (
            batch["document"],
            batch["patched_names"],
            batch.drop_columns(["patched_names"]),
        )
        names, patched_names = (
            arr.to_numpy(zero_copy_only=False).tolist()
            for arr in (writes.keys, name_lists.values)
        )
        indices = np.where(
            writes.items.is_valid(), np.arange(len(names)), _ABSENT
        ).tolist()

        carryover = [
            idx for idx in (*untouched.values(), *patched.values()) if idx != _ABSENT
        ]
        entries = (
            pa.concat_arrays([writes.values, entries.take(carryover)])
            if carryover
            else writes.values
        )
        remap = {_ABSENT: _ABSENT, **dict(zip(carryover, count(len(names))))}
        untouched, patched = (
            {name: remap[idx] for name, idx in fields.items()}
            for fields in (untouched, patched)
        )

        max_entries = _BATCH_BYTES // _max_entry_bytes(entries)
        take_indices = []
        offsets = [0]
        spans = (
            pairwise(arr.offsets.to_numpy().tolist()) for arr in (writes, name_lists)
        )
        for n_done, (is_reset, (start, end), (lo, hi)) in enumerate(
            zip(np.asarray(name_lists.is_valid()), *spans), 1
        ):
            row_fields = zip(names[start:end], indices[start:end])
            if is_reset:
                untouched, patched = dict(row_fields), dict.fromkeys(
                    patched_names[lo:hi], _ABSENT
                )
            else:
                for name, idx in row_fields:
                    untouched.pop(name, None)
                    patched[name] = idx
            take_indices += untouched.values()
            take_indices += patched.values()
            offsets.append(len(take_indices))
            if len(take_indices) >= max_entries or n_done == len(rows):
                yield _attach_documents(
                    rows[n_done - len(offsets) + 1 : n_done],
                    entries,
                    take_indices,
                    offsets,
                )
                take_indices, offsets = [], [0]


def _max_entry_bytes(entries: pa.StructArray) -> int:
    """Return an upper bound on the size of one entry in bytes, including offsets."""
    children = [entries.field(0), *entries.field(1).flatten()]
    return sum(8 + (pc.max(pc.binary_length(child)).as_py() or 0) for child in children)


def _attach_documents(
    rows: pa.RecordBatch,
    entries: pa.StructArray,
    indices: list[int],
    offsets: list[int],
) -> pa.RecordBatch:
    """Set each row's ``document`` to the entries selected by its slice of ``indices``, delimited by ``offsets``."""
    index_array = np.array(indices, np.int64)
    is_present = index_array != _ABSENT
    map_offsets = np.concatenate([[0], np.cumsum(is_present)])[offsets]
    fields = entries.take(index_array[is_present])
    documents = pa.MapArray.from_arrays(
        pa.array(map_offsets, pa.int32()), *fields.flatten(), type=rows["document"].type
    )
    return pa.record_batch(
        [documents if name == "document" else rows[name] for name in rows.schema.names],
        rows.schema,
    )
