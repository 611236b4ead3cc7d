"""Safeguards for model fitting: memory and broadcast size limits, and a convergence error."""

import math

MAX_BROADCAST_BYTES = 512 * 1024 * 1024
MAX_WORKING_BYTES = 4 * 1024 * 1024 * 1024


class ConvergenceError(RuntimeError):
    """Raised when a fit reaches its iteration limit without converging."""


def check_matrix_size(description: str, shape: tuple[int, ...], max_bytes: int) -> None:
    """Raise ValueError if allocating a float64 matrix of this shape would exceed `max_bytes`."""
    if (size := 8 * math.prod(shape)) > max_bytes:
        raise ValueError(
            f"{description} would take {size:,} bytes, over {max_bytes:,}; use fewer terms"
        )
