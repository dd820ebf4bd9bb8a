"""Configuration for fuzzy passage matching, and the bounds derived from it."""

from __future__ import annotations

import math
from dataclasses import dataclass

from ticketmill.llm.alignment import TOLERANCE


@dataclass(frozen=True)
class FuzzyMatchConfig:
    """Match thresholds and search parameters for near-duplicate passages.

    A passage has ``min_words`` or more words, compared in lower case, and at most ``1 - min_identity`` edits
    per word. Its first and last words are unedited. A chain links seeds up to ``max_gap`` words apart and is
    aligned that far beyond its ends. An alignment tolerates about ``max_edit_run`` consecutive edits.
    """

    min_words: int = 50
    min_identity: float = 0.8
    max_gap: int = 100
    max_edit_run: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.min_identity < 1:
            raise ValueError("min_identity must be between 0 and 1")
        if self.min_words < max(3 * self.max_edit_run, 1):
            raise ValueError(
                "a passage of min_words must have room for a run of edits and as many words on each side"
            )

    @property
    def seed_words(self) -> int:
        """Maximum seed length that guarantees an unedited seed in every passage, wherever its edits fall."""
        return (
            math.ceil(
                (self.min_words + 1) / (self.min_words * (1 - self.min_identity) + 1)
                - TOLERANCE
            )
            - 1
        )

    @property
    def sure_seeds(self) -> int:
        """Minimum number of seeds a passage shares with its source; an edit changes at most ``seed_words`` seeds."""
        max_edited_seeds = self.seed_words * self.min_words * (1 - self.min_identity)
        return math.ceil(
            self.min_words - self.seed_words + 1 - max_edited_seeds - TOLERANCE
        )

    @property
    def reach(self) -> int:
        """Maximum number of words an alignment may extend from its seeds. Must be enough to cover a whole passage."""
        return max(
            self.max_gap,
            self.min_words + math.ceil(self.min_words * (1 - self.min_identity)),
        )

    @property
    def step(self) -> int:
        """Sampling stride for consecutive shared seeds. An alignment through a sampled seed covers the skipped ones."""
        return max(self.max_gap // 2, 1)
