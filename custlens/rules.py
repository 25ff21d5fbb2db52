"""Business rules that can be configured per shop."""

import tomllib
from collections.abc import Sequence
from dataclasses import dataclass

from custlens.operators.cleaning import NON_PRODUCT_CODES
from custlens.operators.rfm import SEGMENT_RULES, MAX_SCORE, SegmentRule
from custlens.operators.survival import HORIZON_MONTHS
from custlens.operators.valuation import SLIPPING_HIGH_VALUE, TargetRule


@dataclass(frozen=True)
class Rules:
    """Configuration for non-product codes, segmentation, targeting and the projection horizon."""

    non_product_codes: Sequence[str] = NON_PRODUCT_CODES
    segments: Sequence[SegmentRule] = SEGMENT_RULES
    target: TargetRule = SLIPPING_HIGH_VALUE
    horizon_months: int = HORIZON_MONTHS

    @classmethod
    def from_file(cls, path: str) -> "Rules":
        """Load and validate rules from a TOML file, using defaults for omitted keys.

        Supported keys are `non_product_codes` (replaces the whole blocklist), `target_segments`,
        `target_min_m_score` and `horizon_months`.
        """
        defaults = {
            "non_product_codes": list(NON_PRODUCT_CODES),
            "target_segments": list(SLIPPING_HIGH_VALUE.segments),
            "target_min_m_score": SLIPPING_HIGH_VALUE.min_m_score,
            "horizon_months": HORIZON_MONTHS,
        }
        with open(path, "rb") as file:
            overrides = tomllib.load(file)
        for key, value in overrides.items():
            items = value if isinstance(value, list) else []
            if type(value) is not type(defaults.get(key)) or set(map(type, items)) - {
                str
            }:
                raise ValueError(
                    f"{path}: {key} is unknown or has a value of the wrong type"
                )

        codes, segments, min_m_score, horizon = (defaults | overrides).values()
        if unknown := set(segments) - {rule.segment for rule in SEGMENT_RULES}:
            raise ValueError(
                f"{path}: there is no segment {', '.join(sorted(unknown))}"
            )
        if not 1 <= min_m_score <= MAX_SCORE:
            raise ValueError(
                f"{path}: target_min_m_score must be from 1 to {MAX_SCORE}"
            )
        return cls(
            tuple(codes),
            SEGMENT_RULES,
            TargetRule(tuple(segments), min_m_score),
            horizon,
        )


DEFAULT_RULES = Rules()
