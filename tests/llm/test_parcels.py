import tracemalloc

import numpy as np

from tallymill.llm import parcels
from tallymill.llm.batches import Ragged

NUMBERS = np.array(
    [
        0,
        255,
        256,
        parcels.ESCAPE - 1,
        parcels.ESCAPE,
        parcels.ESCAPE + 1,
        2**63,
        2**64 - 1,
    ],
    np.uint64,
)


def test_pack_by_destination_round_trips_boundary_values():
    matrix = np.stack([NUMBERS, NUMBERS[::-1]])
    destinations, packed = parcels.pack_by_destination(
        np.array([2, 2, 2, 2, 2, 7, 9, 9]), matrix
    )
    assert destinations.tolist() == [2, 7, 9]
    assert [part.tolist() for part in parcels.unpack(packed)] == [
        part.tolist() for part in np.hsplit(matrix, [5, 6])
    ]


def test_pack_does_not_copy_all_input_rows():
    rows = [np.tile(np.roll(NUMBERS, shift), 25_000) for shift in range(5)]
    offsets = np.arange(0, 200_001, 4_000)
    assert np.array_equal(
        np.hstack(list(parcels.unpack(parcels.pack(rows, offsets)))), rows
    )
    tracemalloc.start()
    try:
        parcels.pack(rows, offsets)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < rows[0].nbytes


def test_unpack_rows_supports_any_start_offset():
    rows = Ragged.of(NUMBERS, [5, 0, 2, 1, 0])
    narrow, wide = parcels.pack_rows(rows)
    for start in range(5):
        unpacked = parcels.unpack_rows(narrow[start:], wide[start:])
        assert [row.tolist() for row in unpacked] == [row.tolist() for row in rows][
            start:
        ]
