"""Scan documents for credentials and filter out false positives with a random forest.

A high-recall regex finds *candidates*: anything that looks like a key or is assigned to a password field. Most are
hashes, identifiers or placeholders. A random forest trained on labelled findings classifies them by length, character
class transitions, dictionary word coverage, file path and context words. The trees are compiled to CASE expressions,
so the scan is a single pass of SQL functions with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custview.llm.documents import evaluate_once, bounded_sample, text_or_empty
from custview.llm.matches import CONTEXT_CHARS, find_matches, redacted
from custview.workspace import StagingArea

MAX_TRAINING_FINDINGS = 20_000
DICTIONARY_SIZE = 5_000
MIN_SCORE = 0.5

# Names that credentials are commonly assigned to.
SECRET_WORDS = (
    "password passwd pwd secret token key credential auth authorization bearer".split()
)
# Words that typically precede a harmless random-looking string.
HARMLESS_WORDS = "sha sha1 sha256 md5 hash digest checksum commit revision etag uuid guid id trace request integrity".split()
# Words that indicate a placeholder value.
PLACEHOLDER_WORDS = "example sample dummy fake placeholder test your here change changeme insert replace xxxx".split()
# Path keywords for example files and for production configuration files, respectively.
EXAMPLE_PATHS = "test tests spec fixture fixtures mock example examples sample samples doc docs readme lock".split()
LIVE_PATHS = (
    "env config conf settings secrets credentials prod production deploy".split()
)

_LEAST_WORD, _LONGEST_WORD = 3, 12
_KEY_BLOCK = r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----[A-Za-z0-9+/=\s]++(?:-----END [A-Z ]{0,30}PRIVATE KEY-----)?"
_CANDIDATE = "|".join(
    [
        _KEY_BLOCK,
        r"eyJ[\w-]{8,}+(?:\.[\w-]{8,}+){0,2}",
        # A long token containing a digit or a lowercase-to-uppercase transition.
        r"(?<![\w+/-])(?=[\w+/-]{20})(?=[\w+/-]*?(?:[0-9]|[a-z][A-Z]))[\w+/-]++={0,2}",
    ]
)
_SECRET_NAME = f"(?i:{'|'.join(SECRET_WORDS)})"
_SEPARATOR = "(?::=|=>|[:=])"
_URL_PASSWORD = r"(?<=:)(?<=://[^\s:/@]{1,64}:)[^\s/@]{4,128}+(?=@)"
# The text between a credential name and its value. Its length is unbounded, so it can't be a lookbehind. A long name
# matches as a candidate itself and consumes its "=". Lookbehinds are slow, so cheap checks come first.
_ASSIGNMENT_PREFIX = rf"""(?:(?<!\h)(?=\h*+[:=])(?<={_SECRET_NAME}["']?)\h*+{_SEPARATOR}|(?<==)(?<={_SECRET_NAME}=)>?)\h*+["']?"""
# A password in a URL, or a value of eight or more characters after an assignment prefix (the only capture group).
_ASSIGNED_SECRET = rf"""{_URL_PASSWORD}|({_ASSIGNMENT_PREFIX})(?:{_URL_PASSWORD}|{_KEY_BLOCK}|[^\s"',;]{{8,}}+)"""


@dataclass(frozen=True)
class SecretForest:
    """A trained random forest, represented as plain text so it can be stored as JSON and audited.

    Attributes:
        trees: One SQL expression per tree. Each reads the ``features`` array and returns 1 for a secret, otherwise 0.
        dictionary: Lowercase words used to compute the dictionary coverage feature.
    """

    trees: Sequence[str]
    dictionary: Sequence[str]

    @classmethod
    def train(
        cls,
        findings: DataFrame,
        dictionary: Sequence[str] = (),
        max_findings: int = MAX_TRAINING_FINDINGS,
        num_trees: int = 25,
        max_depth: int = 8,
    ) -> SecretForest:
        """Train on findings with a ``value``, its ``before`` and ``after`` context, a ``path`` and ``is_secret``.

        The forest is fitted on a random sample of at most ``max_findings`` rows. Unlabelled findings are skipped, and
        other nulls are treated as empty. With no labelled findings, the forest has no trees and accepts every candidate.
        """
        words = sorted(
            {
                word.lower()
                for word in [
                    *dictionary,
                    *SECRET_WORDS,
                    *HARMLESS_WORDS,
                    *PLACEHOLDER_WORDS,
                ]
            }
        )
        input_cols = ["value", "before", "after", "path"]
        labelled = findings.select(
            *map(text_or_empty, input_cols), F.col("is_secret").cast("int")
        ).toDF(*input_cols, "label")
        sample = bounded_sample(labelled.dropna(), max_findings)
        with StagingArea(findings.sparkSession) as staging:
            feature_vector = array_to_vector(
                extract_features(*map(F.col, input_cols), words)
            )
            training_data = staging.stage(
                staging.stage(sample).select(feature_vector.alias("features"), "label")
            )
            if training_data.isEmpty():
                return cls((), words)
            forest = RandomForestClassifier(
                numTrees=num_trees, maxDepth=max_depth, minInstancesPerNode=2, seed=0
            ).fit(training_data)
        return cls(
            [
                _tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))
                for tree in forest.trees
            ],
            words,
        )

    def score(self, findings: DataFrame) -> DataFrame:
        """Add ``score``, the fraction of trees that predict a secret, using the same input columns as ``train``."""
        features = extract_features(
            *map(text_or_empty, ["value", "before", "after", "path"]), self.dictionary
        )
        return findings.withColumn("score", F.array(features)).withColumn(
            "score", self.votes_on("score")[0]
        )

    def votes_on(self, features_col: str) -> Column:
        """Return the fraction of trees that predict a secret for each feature array in ``features_col``."""
        score_sql = (
            f"({' + '.join(self.trees)}) / {len(self.trees)}" if self.trees else "1D"
        )
        return F.expr(f"transform({features_col}, features -> {score_sql})")


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path: str = "path",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Scan the full text of each row for secrets. ``path`` is the name of the file path column.

    A null text or path is treated as empty, and ``min_score`` is inclusive. Duplicate rows and rows with a null id are
    processed like any other row, and other columns are ignored.

    Returns:
        ``doc_id``, ``n_candidates``, the ordered ``secrets`` spans (``kind``, ``start`` and ``end`` in code points, and
        ``score``), and the ``redacted`` text. The secret values are not included in the result.
    """
    text = F.col("text")
    texts = docs.select(
        "doc_id", text_or_empty().alias("text"), text_or_empty(path).alias("path")
    )
    has_separator = text.contains("=") | text.contains(":")
    candidates = F.when(has_separator, _find_candidates_with_assignments(text))

    def to_features(match: Column) -> Column:
        return extract_features(
            match["value"],
            match["before"],
            match["after"],
            F.col("path"),
            forest.dictionary,
        )

    def to_span(match: Column, score: Column) -> Column:
        offsets = [match[bound].alias(bound) for bound in ("start", "end")]
        return F.struct(F.lit("secret").alias("kind"), *offsets, score.alias("score"))

    secrets = F.filter(
        F.zip_with("candidates", "scores", to_span),
        lambda span: span["score"] >= min_score,
    )
    return (
        texts.withColumn(
            "candidates", candidates.otherwise(find_matches(text, _CANDIDATE))
        )
        .withColumn("described", F.transform("candidates", to_features))
        .withColumn("scores", forest.votes_on("described"))
        .select(
            "doc_id",
            "text",
            F.size("candidates").cast("bigint").alias("n_candidates"),
            secrets.alias("secrets"),
        )
        .withColumn("redacted", redacted(text, F.col("secrets")))
        .drop("text")
    )


def build_corpus_dictionary(docs: DataFrame, size: int = DICTIONARY_SIZE) -> list[str]:
    """Return the top ``size`` lowercase words by document frequency, breaking ties alphabetically."""
    words = docs.select(
        F.explode(F.array_distinct(F.split(text_or_empty(), " "))).alias("word")
    )
    counts = (
        words.where(F.octet_length("word").between(_LEAST_WORD, _LONGEST_WORD))
        .groupBy("word")
        .count()
    )
    with StagingArea(docs.sparkSession) as staging:
        counts = staging.stage(counts.where(F.col("word").rlike(r"\A[a-z]+\z")))
        # The histogram of counts is small and gives a frequency cutoff, so tasks don't each send a full top-k list.
        histogram = counts.groupBy("count").agg(F.count("*").alias("words"))
        num_more_frequent = F.sum("words").over(
            Window.orderBy(F.desc("count"))
        ) - F.col("words")
        min_count = (
            histogram.withColumn("commoner", num_more_frequent)
            .where(F.col("commoner") < size)
            .agg(F.min("count"))
            .scalar()
        )
        return [
            row.word
            for row in counts.where(F.col("count") >= min_count)
            .orderBy(F.desc("count"), "word")
            .take(size)
        ]


def extract_features(
    value: Column,
    before: Column,
    after: Column,
    path: Column,
    dictionary: Sequence[str],
) -> Column:
    """Build the numeric feature array used to classify a candidate."""
    length = F.greatest(F.length(value), F.lit(1))

    def match_ratio(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    features = [
        F.length(value),
        # Transition rates: character class changes, lowercase to uppercase, and repeated characters.
        match_ratio(
            "[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])|[^a-zA-Z0-9](?=[a-zA-Z0-9])"
        ),
        match_ratio("[a-z][A-Z]"),
        match_ratio(r"(.)(?=\1)"),
        match_ratio("[0-9]"),
        match_ratio("[^a-zA-Z0-9]"),
        _count_dictionary_chars(F.lower(value), dictionary) / length,
        _has_word(path, EXAMPLE_PATHS),
        _has_word(path, LIVE_PATHS),
        _has_word(before, SECRET_WORDS),
        _has_word(before, HARMLESS_WORDS),
        _has_word(F.concat_ws(" ", before, after), PLACEHOLDER_WORDS),
        before.rlike(
            rf"""(?i)(?:{"|".join(SECRET_WORDS)})["']?\s*{_SEPARATOR}?\s*["']?\z|://[^\s/]+:\z"""
        ),
        value.rlike("^(?:-----BEGIN|eyJ|AKIA|AIza|gh[opsu]_|xox[abp]-|sk[_-])"),
    ]
    return F.array(*[feature.cast("double") for feature in features])


def _find_candidates_with_assignments(text: Column) -> Column:
    """Find candidates, moving assignment prefixes to ``before`` with whitespace collapsed so the name still fits."""
    pattern = f"{_ASSIGNED_SECRET}|{_CANDIDATE}"

    def strip_prefix(match: Column, prefix: Column) -> Column:
        before = F.concat(match["before"], F.regexp_replace(prefix, r"\h+", " "))
        return F.struct(
            (match["start"] + F.length(prefix)).alias("start"),
            match["end"].alias("end"),
            F.substr(match["value"], F.length(prefix) + 1).alias("value"),
            F.right(before, F.lit(CONTEXT_CHARS)).alias("before"),
            match["after"].alias("after"),
        )

    def strip_prefixes(matches: Column) -> Column:
        prefixes = F.regexp_extract_all(text, F.lit(pattern), 1)
        return F.when(
            F.size(matches) > 0, F.zip_with(matches, prefixes, strip_prefix)
        ).otherwise(matches)

    return evaluate_once(find_matches(text, pattern), strip_prefixes)


def _has_word(context: Column, words: Sequence[str]) -> Column:
    """Check whether the context contains any of the words, including within snake_case or camelCase identifiers."""
    return context.rlike(rf"(?:(?<![A-Za-z])|(?=[A-Z]))(?i:{'|'.join(words)})(?![a-z])")


def _count_dictionary_chars(value: Column, dictionary: Sequence[str]) -> Column:
    """Count the characters covered by at least one dictionary word."""

    def update_coverage(acc: Column, word: Column) -> Column:
        remaining = F.greatest(acc[1], F.length(word))
        return F.array(acc[0] + F.least(remaining, F.lit(1)), remaining - 1)

    trie_pattern = _build_trie_pattern(
        [word for word in dictionary if len(word) >= _LEAST_WORD]
    )
    words_by_position = F.regexp_extract_all(
        value, F.lit(f"(?s)(?=({trie_pattern}|))."), 1
    )
    return F.aggregate(words_by_position, F.lit([0, 0]), update_coverage)[0]


def _build_trie_pattern(words: Sequence[str]) -> str:
    """Build a trie-structured regex so that matching cost doesn't grow with the number of words."""
    by_letter = groupby(sorted(filter(None, words)), itemgetter(0))
    branches = [
        re.escape(letter) + _build_trie_pattern([word[1:] for word in group])
        for letter, group in by_letter
    ]
    branches += [""] * ("" in words)
    return f"(?:{'|'.join(branches)})" if len(branches) > 1 else "".join(branches)


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Recursively convert a tree's ``toDebugString`` lines ("If", subtree, "Else", subtree) to a SQL expression."""
    split = re.search(r"If \(feature (\d+) <= (\S+)\)", line := next(lines))
    if not split:
        return str(round(float(line.partition("Predict:")[2])))
    left_sql = _tree_to_sql(lines)
    _ = next(lines)
    right_sql = _tree_to_sql(lines)
    return f"CASE WHEN features[{split[1]}] <= {split[2]}D THEN {left_sql} ELSE {right_sql} END"
