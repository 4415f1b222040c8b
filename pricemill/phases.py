"""The four request phases of a harvest. Each phase's results supply the next phase's requests."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Phase:
    """A harvest phase, with its request key columns and its input and result tables."""

    name: str
    request: tuple[str, ...]
    input_table: str
    result_table: str

    @property
    def result_key(self) -> tuple[str, ...]:
        """The key columns that match stored rows to their request.

        Combos rows match by name only, because they carry the ids of their dosages.
        """
        return ("drug_name",) if self.name == "combos" else self.request

    @property
    def resumes_after_first(self) -> bool:
        """Whether to resume after a duplicate's first occurrence (names), not its last (packs)."""
        return self.result_key == ("drug_name",)


INFO = Phase("info", ("drug_name",), "drug_names", "info_rows")
COMBOS = Phase("combos", ("drug_name", "drug_id"), "info_rows", "combo_rows")
PRICES = Phase("prices", ("drug_name", "drug_id", "qty"), "combo_rows", "price_rows")
ADJ = Phase(
    "adj", ("drug_name", "drug_id", "qty", "pharmacy_id"), "price_rows", "adj_rows"
)

PHASES = (INFO, COMBOS, PRICES, ADJ)
PHASE_NAMES = tuple(phase.name for phase in PHASES)

# Identifies a request of any phase; the columns that a phase does not use are null.
REQUEST_KEY = ("phase", *ADJ.request)

# Identifies one run of the collector.
SESSION_KEY = ("phase", "session_id")
