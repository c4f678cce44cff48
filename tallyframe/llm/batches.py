"""Small batches for Python tasks, so that memory does not depend on Arrow's batch size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd

ROWS = 500


def slices(batches: Iterable[pd.DataFrame], rows: int = ROWS) -> Iterator[pd.DataFrame]:
    """The same rows in frames of at most ``rows``."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start : start + rows]
