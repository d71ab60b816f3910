"""The cube method of balanced sampling (Deville and Tillé 2004), balanced on unit count and total size.

In the flight phase, inclusion probabilities take random steps within the null space of both constraints until all
but two are 0 or 1. Each step preserves both totals and every unit's expectation. The landing phase rounds those two.
"""

from itertools import product

import numpy as np

TOLERANCE = 1e-9


def is_undecided(probabilities: np.ndarray) -> np.ndarray:
    """Return a mask of the probabilities strictly between 0 and 1."""
    return (probabilities > 0) & (probabilities < 1)


def _snap_probabilities(probabilities: np.ndarray) -> np.ndarray:
    return np.where(
        np.abs(probabilities - probabilities.round()) < TOLERANCE,
        probabilities.round(),
        probabilities,
    )


def _find_flight_direction(sizes: np.ndarray) -> np.ndarray | None:
    """Project the basis vector of the first movable unit onto the null space, or return None if no unit can move."""
    centred = sizes - sizes.mean()
    sum_of_squares = centred @ centred or 1.0
    for pivot in range(min(len(sizes), 3)):
        direction = -1 / len(sizes) - centred * (centred[pivot] / sum_of_squares)
        direction[pivot] += 1
        if direction[pivot] > 1e-7:
            return direction
    return None


def run_flight_phase(
    probabilities: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return the probabilities after the flight phase, with at most two undecided. Runs in quadratic time.

    Large units are decided first, balanced against all the others at once. That leaves small units for the landing
    phase, which keeps the rounding error low.
    """
    probabilities = probabilities.astype(float)
    units = np.argsort(-sizes, kind="stable")
    while len(units := units[is_undecided(probabilities[units])]):
        current = probabilities[units]
        direction = _find_flight_direction(sizes[units])
        if direction is None:
            break
        # Find the largest step in each direction before a probability reaches 0 or 1.
        rate_to_one = direction / (1 - current)
        rate_to_zero = direction / current
        forward = 1 / max(rate_to_one.max(), -rate_to_zero.min())
        backward = 1 / max(rate_to_zero.max(), -rate_to_one.min())
        current += direction * (
            forward if rng.random() * (forward + backward) < backward else -backward
        )
        probabilities[units] = _snap_probabilities(current)
    return probabilities


def run_landing_phase(probabilities: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the remaining undecided units, minimizing the error in total size first and in unit count second."""
    units = np.flatnonzero(is_undecided(probabilities))

    def rounding_errors(choice: tuple[int, ...]) -> tuple[float, float]:
        deltas = choice - probabilities[units]
        return round(abs(deltas @ sizes[units]), 6), abs(deltas.sum())

    rounded = probabilities.copy()
    rounded[units] = min(product((0, 1), repeat=len(units)), key=rounding_errors)
    return rounded


def _round_unit_early(
    probabilities: np.ndarray, sizes: np.ndarray, unit: int, rng: np.random.Generator
) -> tuple[np.ndarray, float]:
    """Round one unit and rebalance the other undecided units; return the probabilities and the residual size error."""
    other_undecided = is_undecided(probabilities) & (np.arange(len(sizes)) != unit)
    # The other units move towards 1 if this unit is excluded, and towards 0 if it is selected.
    slack = np.stack([1 - probabilities, -probabilities]) * other_undecided
    required = sizes[unit] * np.array([probabilities[unit], 1 - probabilities[unit]])
    available = np.abs(slack @ sizes)
    residuals = np.maximum(required - available, 0)
    selected = (
        residuals.argmin()
        if residuals.any()
        else int(rng.random() < probabilities[unit])
    )
    adjusted = probabilities + slack[selected] * required[selected] / max(
        required[selected], available[selected]
    )
    adjusted[unit] = selected
    return _snap_probabilities(adjusted), residuals[selected]


def draw_cube_sample(
    probabilities: np.ndarray,
    sizes: np.ndarray,
    rng: np.random.Generator,
    final: bool,
    negligible: float = 0,
) -> np.ndarray:
    """Run the flight phase, then the landing phase if ``final``; otherwise leave up to two units for a later draw.

    A unit much larger than the others may be unable to move while the unit count is fixed, and rounding it last
    would cause a large error in total size. Total size takes priority, so such a unit is rounded first, under the
    size constraint alone, unless its size is at most ``negligible``.
    """
    while True:
        after_flight = run_flight_phase(probabilities, sizes, rng)
        undecided_sizes = sizes * is_undecided(after_flight)
        if (
            undecided_sizes.max() <= negligible
            or undecided_sizes.max()
            <= 2 * np.median(sizes[is_undecided(probabilities)])
        ):
            return run_landing_phase(after_flight, sizes) if final else after_flight
        probabilities, residual = _round_unit_early(
            probabilities, sizes, undecided_sizes.argmax(), rng
        )
        if residual and not final:
            return after_flight
