"""Lookup tables of a fixed size that tasks can hold, filled from any number of keys.

A key has one slot, by its low bits, and the heaviest key of a slot keeps it.
So the size of a table never depends on the data, and a lookup tells whether it
found its own key; callers have another way for keys that lost their slot.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class SlotTable:
    """Keys by slot (0: none), and a column of values for each name."""

    keys: np.ndarray
    values: dict[str, np.ndarray]

    @classmethod
    def spread(cls, bits: int, keys: np.ndarray, values: dict[str, np.ndarray]) -> SlotTable:
        """Puts each key and its values into its slot; no two keys share one."""
        slots = (keys & np.uint64((1 << bits) - 1)).astype(np.int64)
        table = cls(np.zeros(1 << bits, dtype=np.uint64), {name: np.zeros(1 << bits, dtype=column.dtype) for name, column in values.items()})
        table.keys[slots] = keys
        for name, column in values.items():
            table.values[name][slots] = column
        return table

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The slot of each key and whether the table holds the key."""
        slots = (keys & np.uint64(len(self.keys) - 1)).astype(np.int64)
        return slots, self.keys[slots] == keys


def slot_entries(frame: DataFrame, key: str, weight: str, values: dict[str, str], bits: int) -> dict:
    """What a table of ``2 ** bits`` slots holds, as arguments of :meth:`SlotTable.spread`.

    ``values`` maps columns of ``frame`` to numpy types.  Only filled slots
    travel to the tasks.
    """
    slot = F.col(key).bitwiseAND((1 << bits) - 1)
    heaviest = frame.groupBy(slot.alias("slot")).agg(F.max(F.struct(weight, key, *(v for v in values if v != weight))).alias("row"))
    rows = heaviest.select(f"row.{key}", *(f"row.{v}" for v in values)).toArrow()
    columns = {name: rows.column(name).to_numpy().astype(kind) for name, kind in values.items()}
    return {"bits": bits, "keys": rows.column(key).to_numpy().view(np.uint64), "values": columns}
