"""Job reports (counts, rejects, losses) go to the 'barlake' logger on
standard error, so a job's standard output stays free for its results."""

from __future__ import annotations

import logging
import sys

_log = logging.getLogger("barlake")
if not _log.handlers:
    _h = logging.StreamHandler(sys.stderr)
    _h.setFormatter(logging.Formatter("%(name)s: %(message)s"))
    _log.addHandler(_h)
    _log.setLevel(logging.INFO)
    _log.propagate = False


def report(message: str) -> None:
    _log.info(message)
