"""Run parameters of an import: dataset, organisation codes, clock and rule mode."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace


def _now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)


@dataclass(frozen=True)
class ImportProfile:
    """Everything an import run needs besides its tables.

    ``run_ts`` is the single "now" of a run, in UTC; every lineage and
    sensitivity date written by the run uses it, so recomputing a plan never
    changes a stamped value.
    """

    dataset_id: str = "ds-main"
    organisation: str = "PNG"
    device: str = "obsocc"
    taxref_version: str = "11.0"
    utc_offset: str = "-04:00"
    run_ts: dt.datetime = field(default_factory=_now_utc)
    corrected_rules: bool = False
    strict: bool = False
    # Entry added to the dataset registry when the dataset is missing.
    dataset_code: str = "Observations occasionnelles"
    dataset_description: str = "Observations occasionnelles saisies sur le terrain"
    dataset_framework: str = "obsocc"
    # Referential used when sensitivity is reassessed from taxon statuses.
    sensitivity_referential: str = "Ref_provisoire_971"
    sensitivity_version: str = "1.0"
    # Threat and protection codes that make a taxon sensitive.
    threat_codes: tuple[str, ...] = ("CR", "EN", "RE", "EW", "NE", "DD")
    protection_codes: tuple[str, ...] = ("EPN", "EPC", "EPI")

    def with_(self, **changes) -> "ImportProfile":
        return replace(self, **changes)

    @property
    def listed_codes(self) -> tuple[str, ...]:
        return self.threat_codes + self.protection_codes
