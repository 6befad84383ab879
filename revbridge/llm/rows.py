"""Arrays of different lengths, kept in one."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

import numpy as np


@dataclass
class Rows:
    """Arrays of different lengths, one after the other in ``values``; row ``i`` is ``first[i]:first[i + 1]``."""

    values: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, rows: list[list[int]]) -> Rows:
        return cls(np.fromiter(chain.from_iterable(rows), np.int64), np.append(0, np.cumsum([len(r) for r in rows], dtype=np.int64)))

    def then(self, other: Rows) -> Rows:
        return Rows(np.append(self.values, other.values), np.append(self.first, other.first[1:] + self.first[-1]))

    def take(self, rows: np.ndarray) -> Rows:
        first = np.append(0, np.cumsum(self.first[rows + 1] - self.first[rows]))
        return Rows(self.values[np.arange(first[-1]) + np.repeat(self.first[rows] - first[:-1], np.diff(first))], first)

    def sums(self) -> np.ndarray:
        """The sum of each row; no row may be empty."""
        return np.add.reduceat(self.values, self.first[:-1])
