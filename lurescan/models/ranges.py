"""Hyperparameter search spaces for random search."""

import math
import random
from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

Hyperparameters = Mapping[str, Any]


class LogUniform(NamedTuple):
    """A log-uniform distribution between ``low`` and ``high``."""

    low: float
    high: float


# Each parameter is sampled log-uniformly or chosen from a list or range.
SearchSpace = Mapping[str, LogUniform | Sequence]


def sample_hyperparameters(
    space: SearchSpace, num_samples: int, seed: int
) -> list[Hyperparameters]:
    """Sample independent hyperparameter sets. For a given seed, a shorter list is a prefix of a longer one."""
    rng = random.Random(seed)

    def sample_value(distribution: LogUniform | Sequence) -> Any:
        if isinstance(distribution, LogUniform):
            return math.exp(
                rng.uniform(math.log(distribution.low), math.log(distribution.high))
            )
        return rng.choice(distribution)

    return [
        {name: sample_value(distribution) for name, distribution in space.items()}
        for _ in range(num_samples)
    ]


def validate_choice(name: str, value: Any, choices: Sequence) -> None:
    """Raise ``ValueError`` if ``value`` is not one of ``choices``."""
    if value not in choices:
        raise ValueError(f"{name} must be one of {list(choices)}, not {value!r}")
