"""Vectorised two-sided CUSUM with a reset after each alarm.

Position p is the state after p points. Each of the two sums is a prefix sum minus its minimum since
the last reset. This allows the next alarm to be found for every possible reset at once, and alarm
chains to be traversed by pointer doubling instead of looping over points.
"""

import numpy as np


class Walk:
    """CUSUM prefix sums of z-scores. Two-row arrays hold the upward and downward sums."""

    def __init__(self, z: np.ndarray, slack: float, limit: float):
        self.size = len(z)
        self.never = len(z) + 1
        self._limit = limit
        self._totals = np.pad(
            np.cumsum([z - slack, -z - slack], axis=1), [(0, 0), (1, 0)]
        )
        self._peaks = [np.pad(self._totals, [(0, 0), (0, 1)], constant_values=np.inf)]
        positions = np.arange(self.never + 1)
        for power in range(self.size.bit_length() - 1):
            shifted_peaks = self._peaks[-1].take(
                positions + 2**power, axis=1, mode="clip"
            )
            self._peaks.append(np.maximum(self._peaks[-1], shifted_peaks))
        crossings = self._first_above(positions[:-1], self._totals + limit)
        self._next_alarm = np.minimum.accumulate(
            np.append(crossings, self.never)[::-1]
        )[::-1]

    def scan(
        self, starts: np.ndarray, initial_sums: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return alarm positions, their sums and the final sums, given each segment's `initial_sums`."""
        ends = np.append(starts[1:], self.size)
        end_by_position = np.concatenate([[0], np.repeat(ends, ends - starts), [0]])
        pointers = np.where(
            self._next_alarm <= end_by_position, self._next_alarm, self.never
        )
        new_alarms = self._first_alarms(starts, initial_sums)
        alarms = new_alarms = new_alarms[new_alarms <= ends]
        while len(new_alarms):
            new_alarms = pointers[alarms][pointers[alarms] < self.never]
            alarms = np.append(alarms, new_alarms)
            pointers = pointers[pointers]

        boundaries = np.unique(np.concatenate([starts, alarms, [self.size]]))
        minima = np.minimum.reduceat(self._totals, boundaries[:-1], axis=1)
        start_indices = np.searchsorted(boundaries, starts)
        minima[:, start_indices] = np.minimum(
            minima[:, start_indices], self._totals[:, starts] - initial_sums
        )
        sums = np.maximum(self._totals[:, boundaries[1:]] - minima, 0)
        final_sums = np.zeros(2) if self.size in alarms else sums[:, -1]
        return alarms, sums[:, np.searchsorted(boundaries, alarms) - 1], final_sums

    def summary(self) -> np.ndarray:
        """Build the lookup table that `compute_final_sums` uses to map initial sums to final sums.

        Higher initial sums can only move the first alarm earlier, to a new peak of a prefix sum,
        and the state after an alarm does not depend on them. Each row holds the two initial sums
        above which one such peak triggers an alarm, followed by the resulting final sums. The last
        row covers the case with no alarm.
        """
        positions = np.arange(self.never + 1)
        last_alarm = np.where(
            self._next_alarm < self.never, self._next_alarm, positions
        )
        for _ in range(self.size.bit_length()):
            last_alarm = last_alarm[last_alarm]
        suffix_minima = np.minimum.accumulate(self._totals[:, ::-1], axis=1)[:, ::-1]
        final_sums = self._totals[:, -1:] - suffix_minima

        first_alarm_bound = self._next_alarm[0]
        thresholds = self._limit - np.maximum.accumulate(
            self._totals[:, : first_alarm_bound + 1], axis=1
        )
        thresholds[:, first_alarm_bound:] = -np.inf
        peaks = np.flatnonzero((thresholds[:, 1:] < thresholds[:, :-1]).any(axis=0)) + 1
        # Keep only the latest of consecutive peaks that lead to the same last alarm.
        peaks = peaks[np.diff(last_alarm[peaks], append=-1) != 0]
        alarm_cases = np.vstack(
            [thresholds[:, peaks], final_sums[:, last_alarm[peaks]]]
        ).T
        return np.vstack([alarm_cases, [*self._totals[:, -1], *final_sums[:, 0]]])

    def _first_alarms(self, starts: np.ndarray, initial_sums: np.ndarray) -> np.ndarray:
        crossings = self._first_above(
            starts, self._totals[:, starts] - initial_sums + self._limit
        )
        return np.minimum(crossings, self._next_alarm[starts])

    def _first_above(self, starts: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Find the first position after each start where either prefix sum exceeds its threshold."""
        positions = np.tile(starts + 1, (2, 1))
        for power in reversed(range(len(self._peaks))):
            positions += (
                np.take_along_axis(self._peaks[power], positions, axis=1) <= thresholds
            ) * 2**power
        return positions.min(axis=0)


def compute_final_sums(summary: np.ndarray, initial_sums: np.ndarray) -> np.ndarray:
    """Compute a segment's final sums from its `Walk.summary` and initial sums."""
    matching_cases = np.flatnonzero((initial_sums > summary[:-1, :2]).any(axis=1))
    if len(matching_cases):
        return summary[matching_cases[0], 2:]
    return np.maximum(initial_sums + summary[-1, :2], summary[-1, 2:])
