"""The extraction cursor: the high-water mark of landed records, persisted in the landing zone."""

from __future__ import annotations

import re
from datetime import datetime

from ticketmill.sources.landing import LandingZone
from ticketmill.sources.tickets import CREATION_FIELD
from ticketmill.storage.files import HadoopDirectory


class Cursor:
    """Tracks the high-water mark of one column for a backfill that begins at ``start``.

    Each save writes a new numbered checkpoint file and only the latest is read, so an interrupted
    save leaves the previous position intact.
    """

    def __init__(
        self, landing: LandingZone, start: datetime, column: str = CREATION_FIELD
    ):
        self.start = start
        self._folder = HadoopDirectory(
            landing.spark, landing.folder.child("_cursor/" + re.sub(r"\W", "_", column))
        )

    def saved(self) -> datetime | None:
        """Return the saved position, if any. It is ignored if ``start`` has changed, which triggers a new backfill."""
        checkpoints = self._saves()
        state = self._folder.read_json(checkpoints[-1]) if checkpoints else {}
        return (
            datetime.fromisoformat(state["position"])
            if state.get("start") == self.start.isoformat()
            else None
        )

    def position(self) -> datetime:
        """Return the next run's resume point: the saved position, falling back to ``start``."""
        return self.saved() or self.start

    def advance(self, position: datetime) -> None:
        """Save ``position`` along with ``start``, only if it is later than the current position."""
        if position > self.position():
            version = (
                max(
                    (int(name.removesuffix(".json")) for name in self._saves()),
                    default=0,
                )
                + 1
            )
            state = {"position": position.isoformat(), "start": self.start.isoformat()}
            self._folder.write_json(f"{version:09d}.json", state)

    def _saves(self) -> list[str]:
        return [
            name for name in self._folder.entries() if re.fullmatch(r"\d+\.json", name)
        ]
