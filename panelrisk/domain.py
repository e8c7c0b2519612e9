"""Domain definitions for a loan panel: key columns, loan states and prediction targets."""

from dataclasses import dataclass

# Identifies a loan-month. The raw panel may contain duplicate keys, distinguished by `record_id`.
KEY_COLUMNS = ["loan_id", "reporting_month"]

# Loan states. A state's index in this tuple is its ordinal.
STATES = ("CURRENT", "DPD30", "DPD60", "DPD90", "DEFAULT", "PREPAID")
ACTIVE_STATES = STATES[:4]
DELINQUENT_STATES = STATES[1:4]
CLOSED_STATES = STATES[4:]

# One probability column per state, in the order of STATES.
PROBABILITY_COLUMNS = tuple(f"p_{state.lower()}" for state in STATES)

# The candidate model families compared for every target.
MODEL_FAMILIES = ("linear", "trees")


@dataclass(frozen=True)
class Target:
    """A binary target: `label` is its label column and `horizon` its forecast horizon in months."""

    name: str
    label: str
    horizon: int

    @property
    def probability(self) -> str:
        """The name of this target's predicted probability column."""
        return f"prob_{self.name}"


DELINQ_3M = Target("delinq_3m", "next_3m_delinquency_flag", 3)
DELINQ_6M = Target("delinq_6m", "next_6m_delinquency_flag", 6)
DEFAULT_12M = Target("default_12m", "next_12m_default_flag", 12)
PREPAY_12M = Target("prepay_12m", "next_12m_prepayment_flag", 12)
TARGETS = (DELINQ_3M, DELINQ_6M, DEFAULT_12M, PREPAY_12M)
