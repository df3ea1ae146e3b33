"""Parameters that change results, with their defaults."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field, fields, replace
from datetime import datetime

DEFAULT_AS_OF = datetime(2025, 5, 1, 0, 0, 0)


@dataclass(frozen=True)
class RiskParams:
    """Settings for feature windows, the model and the risk labels.

    ``platforms`` of ``None`` (or empty) means every platform.  Time windows are
    half-open: ``[as_of - days, as_of)``.
    """

    as_of: datetime = DEFAULT_AS_OF
    platforms: tuple[str, ...] | None = None
    train_days: int = 30
    score_days: int = 2
    lookup_days: int = 30
    # isolation forest
    n_trees: int = 300
    max_samples: int = 256
    contamination: float = 0.02
    seed: int = 42
    # blending and labels
    forest_weight: float = 0.7
    zscore_weight: float = 0.3
    high_threshold: float = 0.90
    medium_threshold: float = 0.50
    top_n: int = 5
    extra: dict = field(default_factory=dict, compare=False)

    @property
    def result_key(self) -> str:
        """Short name for all parameters but ``as_of``, so that stored results of other parameters are not taken."""
        values = [(f.name, getattr(self, f.name)) for f in fields(self) if f.name not in ("as_of", "extra")]
        return hashlib.sha1(repr(values).encode()).hexdigest()[:10]

    def with_(self, **changes) -> "RiskParams":
        return replace(self, **changes)
