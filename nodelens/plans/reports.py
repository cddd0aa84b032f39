"""Run reports for batch jobs."""

import logging
from dataclasses import dataclass

logger = logging.getLogger("nodelens")


@dataclass(frozen=True)
class Report:
    """A job's counts and the path to its Parquet dataset of line issues, if any."""

    counts: dict[str, int]
    issues_path: str | None = None

    def __or__(self, other: "Report") -> "Report":
        """Merge the reports of two steps."""
        return Report(self.counts | other.counts, self.issues_path or other.issues_path)


def report(issues_path: str | None = None, **counts: int) -> Report:
    """Log the outcome of a step and return it as a :class:`Report`."""
    logger.info(", ".join(f"{name}: {count}" for name, count in counts.items()))
    if issues_path:
        logger.warning("Lines with issues are listed in %s", issues_path)
    return Report(counts, issues_path)
