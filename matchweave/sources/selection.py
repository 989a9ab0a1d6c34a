"""Filters that select the subset of each raw feed to load."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from matchweave.sources.matches import MatchFeed, MatchFilter
from matchweave.sources.odds import OddsFeed
from matchweave.sources.runner import Source
from matchweave.sources.xg import XgFeed


@dataclass(frozen=True)
class FeedFilter(MatchFilter):
    """Extends `MatchFilter` with filters for the other feeds. `season` applies to both matches and xG pages."""

    league: str | None = None
    sport_keys: Sequence[str] | None = None

    def source(self, source_cls: type[Source], df_or_path: DataFrame | str) -> Source:
        """Instantiate `source_cls` with the filters that apply to it."""
        filters = {
            MatchFeed: [self],
            XgFeed: [self.league, self.season],
            OddsFeed: [self.sport_keys],
        }
        return source_cls(df_or_path, *filters.get(source_cls, []))


NO_FILTER = FeedFilter()
