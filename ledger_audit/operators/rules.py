"""Audit rule definitions and scoring policy."""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from decimal import Decimal

from ledger_audit.operators.baselines import SPIKE_K

# Score added to a record for each rule it violates. Results list the rules in this order.
DEFAULT_WEIGHTS = {
    "negative_revenue": 5,
    "revenue_spike": 4,
    "cost_exceeds_revenue": 3,
    "severe_loss": 3,
    "units_zero_revenue_exists": 2,
    "zero_revenue": 2,
    "missing_region": 1,
}

# Row-level Spark SQL predicates. `spike_limit` comes from `baselines.with_spike_limit`.
NEGATIVE_REVENUE = "revenue < 0"
REVENUE_SPIKE = "revenue > spike_limit"
COST_EXCEEDS_REVENUE = "cost > revenue"
UNITS_ZERO_REVENUE_EXISTS = "(units_sold = 0 AND revenue > 0)"
ZERO_REVENUE = "(revenue = 0 AND units_sold > 0)"
MISSING_REGION = "(region IS NULL OR region = '')"

HAS_REGION = "region != ''"
HAS_REVENUE = "revenue > 0"
# The three faults that reconciliation counts. None of them needs a baseline.
FAULTY = (
    f"({NEGATIVE_REVENUE} OR {COST_EXCEEDS_REVENUE} OR {UNITS_ZERO_REVENUE_EXISTS})"
)


def margin_below_sql(threshold: Decimal | float) -> str:
    """Build a SQL predicate for profit / revenue < `threshold`, treating undefined margins as 0.

    It multiplies rather than divides, so a margin exactly at the threshold never matches.
    """
    predicate = f"""CASE WHEN revenue > 0 THEN profit < revenue * {threshold}BD
                     WHEN revenue < 0 THEN profit > revenue * {threshold}BD END"""
    if threshold > 0:
        return f"coalesce({predicate}, true)"
    return f"((profit < 0 OR revenue < 0) AND {predicate})"


@dataclass(frozen=True)
class Rule:
    """A named row-level SQL predicate and the weight it adds to a matching record's score."""

    name: str
    weight: int
    condition: str

    @property
    def flag(self) -> str:
        """The condition as a boolean SQL expression, with null coalesced to false."""
        return f"coalesce({self.condition}, false)"


@dataclass(frozen=True)
class Policy:
    """Rules, weights and thresholds for an audit.

    Attributes:
        weights: Overrides for `DEFAULT_WEIGHTS`, keyed by rule name.
        spike_k: Revenue spike threshold, in standard deviations above the product mean.
        loss_margin: Margin (profit / revenue) below which a loss is severe.
        critical_from: Minimum score for CRITICAL severity.
        high_from: Minimum score for HIGH severity.
        extra_rules: Custom rules, evaluated after the built-in ones.
    """

    weights: Mapping[str, int] = field(default_factory=dict)
    spike_k: Decimal | float = SPIKE_K
    loss_margin: Decimal | float = Decimal("-0.20")
    critical_from: int = 5
    high_from: int = 3
    extra_rules: tuple[Rule, ...] = ()

    def __post_init__(self) -> None:
        unknown_rules = sorted(set(self.weights) - set(DEFAULT_WEIGHTS))
        if unknown_rules:
            raise ValueError(
                f"Weights given for unknown rules: {', '.join(unknown_rules)}"
            )
        if len(set(self.rule_names)) < len(self.rule_names):
            raise ValueError("Every rule needs a name of its own")

    @classmethod
    def from_row(cls, row: Mapping) -> "Policy":
        """Create a policy from a row of the `audit_policies` table."""
        return cls(
            weights={name: row[f"w_{name}"] for name in DEFAULT_WEIGHTS},
            spike_k=row["spike_k"],
            loss_margin=row["loss_margin"],
            critical_from=row["critical_from"],
            high_from=row["high_from"],
        )

    def describe(self) -> str:
        """Serialize all settings to canonical JSON, so equivalent policies give the same string."""
        settings = {
            **asdict(self),
            "weights": {**DEFAULT_WEIGHTS, **self.weights},
            "spike_k": float(self.spike_k),
            "loss_margin": float(self.loss_margin),
        }
        return json.dumps(settings, sort_keys=True)

    @property
    def rules(self) -> tuple[Rule, ...]:
        """The seven built-in rules, followed by any custom rules."""
        conditions = {
            "negative_revenue": NEGATIVE_REVENUE,
            "revenue_spike": REVENUE_SPIKE,
            "cost_exceeds_revenue": COST_EXCEEDS_REVENUE,
            "severe_loss": margin_below_sql(self.loss_margin),
            "units_zero_revenue_exists": UNITS_ZERO_REVENUE_EXISTS,
            "zero_revenue": ZERO_REVENUE,
            "missing_region": MISSING_REGION,
        }
        weights = {**DEFAULT_WEIGHTS, **self.weights}
        builtin_rules = (
            Rule(name, weight, conditions[name]) for name, weight in weights.items()
        )
        return (*builtin_rules, *self.extra_rules)

    @property
    def rule_names(self) -> tuple[str, ...]:
        """The names of the flag columns, in order."""
        return tuple(rule.name for rule in self.rules)


DEFAULT_POLICY = Policy()
