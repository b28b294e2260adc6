"""Data quality checks to run on the loaded tables before building models."""

import logging

from deckwright.errors import FailedChecksError
from deckwright.plans.checks import run_source_checks
from deckwright.sources.database import Database

log = logging.getLogger(__name__)


def validate_sources(database: Database) -> None:
    """Run and log every check, then raise `FailedChecksError` if any failed."""
    sources = database.read_all(
        "oracle_cards", "commanders", "commander_lists", "list_types"
    )
    failed_checks = []
    for check in run_source_checks(*sources).collect():
        level = logging.INFO if check.passed else logging.WARNING
        log.log(
            level,
            "%s: %d of %d rows fail",
            check.check_name,
            check.failed,
            check.checked,
        )
        if not check.passed:
            failed_checks.append(check.check_name)
    if failed_checks:
        raise FailedChecksError(f"Failed checks: {', '.join(failed_checks)}")
