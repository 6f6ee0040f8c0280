"""Extract the main text of web pages using per-host majority voting.

Scoring a page in isolation is unreliable: unmarked comments below a short article may be its largest body of text.
Pages on the same host share a few templates, so each page scores its containers and votes for the tag-and-class path
of the best one. Votes are counted per host, and each page is then parsed again and extracted using the winning paths.
Votes are pre-aggregated before the shuffle. A host can have any number of winning paths, since each page looks up only
its own paths and hot keys are spread across tasks. Pages whose own best path wins are almost never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custview.llm.arrays import split_batches
from custview.llm.documents import text_or_empty
from custview.llm.html_outline import read_outline
from custview.operators.bloom import BloomFilter
from custview.operators.skew import skew_aware_join
from custview.session import register_pickle_by_value
from custview.sizing import MIB
from custview.workspace import stage

# Minimum number of votes for a path to win, regardless of the host's page count.
MIN_VOTES = 2

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"

register_pickle_by_value(__name__)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article text from each row of ``pages``, which must have ``page_id``, ``url`` and ``html``.

    Character references are decoded, whitespace is collapsed, and blocks are joined in document order. Pages are parsed
    in full, even if very long or malformed. A page with no host, or none of its host's winning paths, falls back to its
    own best container. Null html or a missing article yields empty text. Duplicate rows each vote and are all returned.
    Other columns are ignored.

    Returns:
        ``page_id``, ``url``, ``text``, ``n_chars``, the extraction ``path``, and a ``by_consensus`` flag.
    """
    pages = _with_hosts(pages).withColumn("page_key", _page_key())
    join_key = F.col("page_key")
    pages_with_host = pages.where(F.col("host") != "").select(
        "page_key", "host", "html"
    )
    page_votes = stage(
        pages_with_host.mapInArrow(
            _emit_path_votes,
            "page_key binary, host string, best string, paths array<string>",
        )
    )
    overrides = stage(
        _find_overridden_pages(page_votes).withColumn(
            "by_consensus", F.isnotnull("winner")
        )
    )
    candidates, unmatched = BloomFilter.of_keys(overrides, join_key).split(
        pages, join_key
    )
    candidates = skew_aware_join(
        candidates,
        overrides,
        ["page_key"],
        "left",
        keys_like=page_votes,
        has_copies=True,
    )
    extraction_input = candidates.unionByName(
        unmatched, allowMissingColumns=True
    ).select(
        "page_id",
        "url",
        "html",
        "winner",
        F.coalesce("by_consensus", F.col("host") != "").alias("by_consensus"),
    )
    schema = (
        "page_id bigint, url string, by_consensus boolean, text string, path string"
    )
    extracted = extraction_input.mapInArrow(_extract_article_batches, schema)
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "path", "by_consensus")


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL without user info or port, or an empty string if it has none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST, 1))


def _with_hosts(pages: DataFrame) -> DataFrame:
    url = F.col("url").cast("string")
    columns = [
        F.col("page_id").cast("bigint"),
        url,
        extract_host(url),
        text_or_empty("html"),
    ]
    return pages.select(columns).toDF("page_id", "url", "host", "html")


def _page_key() -> Column:
    """Build a surrogate key by hashing the id, URL and HTML, since ids and URLs may be null or duplicated."""
    return F.unhex(
        F.sha2(
            F.to_json(F.struct("page_id", "url", F.sha2("html", 256).alias("html"))),
            256,
        )
    )


def _select_winning_paths(candidate_paths: DataFrame) -> DataFrame:
    """Return each winning ``host`` and ``path`` pair with its ``votes``.

    Besides reaching ``MIN_VOTES``, a path must be the best on a majority of the pages that contain it. This stops one
    template's article path from being applied to another template, where it is only a wrapper around the article.
    """
    aggregations = [
        F.count("*").alias("pages"),
        F.count_if(F.col("path") == F.col("best")).alias("votes"),
    ]
    vote_counts = candidate_paths.groupBy("host", "path").agg(*aggregations)
    votes = F.col("votes")
    return vote_counts.where((votes >= MIN_VOTES) & (2 * votes > F.col("pages"))).drop(
        "pages"
    )


def _find_overridden_pages(page_votes: DataFrame) -> DataFrame:
    """Return the ``page_key`` and ``winner`` of pages whose winner differs from their own best path.

    ``winner`` is the page's winning path with the most votes, with ties broken alphabetically, or null if it has none.
    """
    candidate_paths = page_votes.select(
        "page_key", "host", "best", F.explode_outer("paths").alias("path")
    )
    winning_paths = stage(_select_winning_paths(candidate_paths))
    paths_with_votes = skew_aware_join(
        candidate_paths,
        winning_paths,
        ["host", "path"],
        "left",
        spread_by=["page_key"],
        has_copies=True,
    )
    is_winning_path = F.isnotnull("votes")
    best_path = F.col("best")
    winner = F.min(F.when(is_winning_path, F.struct(-F.col("votes"), "path")))[
        "path"
    ].alias("winner")
    page_winners = (
        paths_with_votes.where(is_winning_path | F.col("path").eqNullSafe(best_path))
        .groupBy("page_key", "best")
        .agg(winner)
    )
    return page_winners.where(F.isnull("winner") | (F.col("winner") != best_path)).drop(
        "best"
    )


def _emit_path_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "html", 4 * MIB):
        outlines = map(read_outline, batch["html"].to_pylist())
        best_paths, paths = zip(
            *((outline.best_path(), sorted(outline.paths())) for outline in outlines)
        )
        columns = {
            "best": pa.array(best_paths, pa.string()),
            "paths": pa.array(paths, pa.list_(pa.string())),
        }
        yield pa.record_batch(
            {"page_key": batch["page_key"], "host": batch["host"], **columns}
        )


def _extract_article_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "html", 4 * MIB):
        texts, paths = zip(
            *map(
                _extract_article, batch["html"].to_pylist(), batch["winner"].to_pylist()
            )
        )
        columns = {name: batch[name] for name in ("page_id", "url", "by_consensus")}
        yield pa.record_batch(
            {**columns, "text": pa.array(texts), "path": pa.array(paths, pa.string())}
        )


def _extract_article(page: str, winner: str | None) -> tuple[str, str | None]:
    outline = read_outline(page)
    path = outline.best_path() if winner is None else winner
    return outline.text_at(path), path
