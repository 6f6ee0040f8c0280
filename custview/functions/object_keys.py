"""Column expressions for parsing the object keys of files in the raw zone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from custview.feeds import FEEDS, RAW, Feed


def matches_feed_extension(key: Column, feed: Feed) -> Column:
    """Check whether the key has the feed's file extension (case-sensitive), regardless of directory."""
    return key.endswith(f".{feed.file_format}")


def feed_name(key: Column) -> Column:
    """Return the feed name for the key's file extension, or null if the extension is not recognized."""
    return _map_by_feed(key, lambda feed: F.lit(feed.name))


def is_misplaced(key: Column) -> Column:
    """Check whether a feed's file is outside that feed's raw directory."""
    return F.coalesce(
        _map_by_feed(key, lambda feed: ~key.startswith(f"{RAW}/{feed.folder}/")),
        F.lit(False),
    )


def zone_key(key: Column, zone: str) -> Column:
    """Rewrite the key for another zone. Only a leading ``raw/`` is stripped, so ``withdraw/`` is left intact."""
    return F.concat(F.lit(f"{zone}/"), F.regexp_replace(key, rf"\A{RAW}/", ""))


def _map_by_feed(key: Column, value_fn: Callable[[Feed], Column]) -> Column:
    return F.coalesce(
        *[F.when(matches_feed_extension(key, feed), value_fn(feed)) for feed in FEEDS]
    )
