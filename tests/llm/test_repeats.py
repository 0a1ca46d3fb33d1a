"""Test the hash-counting shuffle network outside Spark so that the load on each cell can be measured."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotesieve.llm.repeats import MESSAGE_SCHEMA, HashedTexts, ShuffleNetwork
from quotesieve.llm.words import BASES

FAN_OUT, BLOCKS_PER_CELL, OWN_HASHES = 6, 4, 10


@pytest.mark.parametrize("n_levels", [1, 2, 3])
@pytest.mark.usefixtures("spark")
def test_cell_load_stays_bounded_with_hot_hash_in_every_block(n_levels):
    network = ShuffleNetwork(
        FAN_OUT, n_levels, to_arrow_schema(StructType.fromDDL(MESSAGE_SCHEMA))
    )
    n_blocks = BLOCKS_PER_CELL * FAN_OUT**n_levels
    key = pa.nulls(1, network.schema.field("keys").type.value_type)
    random_hashes = np.random.default_rng(n_levels).integers(
        1, 3 * OWN_HASHES * n_blocks, (n_blocks, OWN_HASHES), np.uint64
    )
    hashes = np.pad(random_hashes, [(0, 0), (1, 0)])

    messages, max_cell_load = [], 0
    for block, row in enumerate(hashes):
        messages += network.from_block(
            block,
            key,
            HashedTexts(row, row * BASES[1], np.array([0, len(row)]), np.zeros(1)),
        )
    for step in range(2 * n_levels - 1):
        shuffled = pa.Table.from_batches(messages).sort_by(
            [("cell", "ascending"), ("sender", "ascending")]
        )
        n_hashes = pc.binary_length(shuffled["hashes"]).fill_null(0).to_numpy() // 8
        max_cell_load = max(
            max_cell_load, np.bincount(shuffled["cell"], n_hashes).max()
        )
        messages = list(network.handle(step, shuffled.combine_chunks().to_batches(50)))

    is_duplicate = np.zeros(hashes.shape, bool)
    for message in pa.Table.from_batches(messages).to_pylist():
        is_duplicate[message["cell"], np.frombuffer(message["places"], np.uint32)] = (
            True
        )
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    assert (is_duplicate == (counts[inverse] > 1)).all()
    assert max_cell_load <= 2.5 * BLOCKS_PER_CELL * OWN_HASHES
