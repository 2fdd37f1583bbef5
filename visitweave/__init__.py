"""Group emergency department visits into patient encounters with Spark."""

from visitweave.operators.lookups import Lookups
from visitweave.rules import EncounterRules, TransferRule
from visitweave.schema import CodedColumn
from visitweave.visits import Visits

__all__ = ["CodedColumn", "EncounterRules", "Lookups", "TransferRule", "Visits"]
