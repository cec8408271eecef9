"""Embed model parameters as literals in a query plan."""

from __future__ import annotations

import numpy as np


def array_sql(values: np.ndarray) -> str:
    """Return a SQL array literal for a short vector of finite numbers, with no loss of precision.

    Spark constant-folds the array and serialises it with the tasks. Iterations that look up parameters
    this way avoid a join and reuse the code generated for the previous iteration.
    """
    suffix = "D" if values.dtype.kind == "f" else ""
    return f"array({', '.join(f'{value!r}{suffix}' for value in values.tolist())})"
