"""Detect and redact credentials, using a random forest to filter out false positives.

A high-recall regex extracts candidates. The forest classifies each by its length, character class
transitions, dictionary coverage, file path and surrounding context. The trees are compiled into
one SQL expression, so a scan is a single pass of built-in functions with no shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    left,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyworks.functions.columns import quoted_col, evaluate_once
from tallyworks.llm.secret_examples import starter_findings
from tallyworks.llm.tables import DOCUMENTS
from tallyworks.sources.workspace import materialize

REDACTION = "[SECRET]"
MAX_FINDINGS = 200_000
TREES = 25
TREE_DEPTH = 9

# Words that are common in placeholders and code identifiers, but not in random values.
DICTIONARY = (
    "access account admin api application auth change client code config content data default demo dummy empty "
    "enter environ example fake false file handler here image index insert item key list local manager message "
    "model name none null number object page password path placeholder private process public redacted replace "
    "request required response sample secret server service session settings string test text this token true "
    "type undefined user value with your"
).split()

_CREDENTIAL_WORD = "key|token|secret|passw(?:or)?d|pwd|pass|auth|credentials?"
_ASSIGNMENT = r"""[=>]?[ \t]*+["']?"""
_URL_USER = r"://[^\s:/@]{0,64}+:"
_CANDIDATE_PATTERN = "|".join(
    [
        # In order: private key blocks, URL passwords, credential assignments and long alphanumeric tokens.
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s\\]*+(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
        rf"{_URL_USER}[^\s@/]{{3,}}+(?=@)",
        rf"""[=:](?<=(?i:{_CREDENTIAL_WORD})["']?[ \t]{{0,3}}[=:]){_ASSIGNMENT}[^\s"'`,;&<>(){{}}\[\]]{{6,}}+""",
        r"(?<![\w+/-])(?=[\w+/-]{20})(?=AKIA|[A-Za-z_+/-]*+\d)(?=[\d_+/-]*+[A-Za-z])"
        r"[\w+/-]++(?:\.[\w-]{10,}+){0,2}+={0,2}",
    ]
)
_VALUE_PREFIX_PATTERN = rf"^(?:{_URL_USER}|[=:]{_ASSIGNMENT})"

# Well-known, issuer-specific credential prefixes.
_ISSUER_PATTERN = r"^(?:AKIA|ASIA|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza|eyJ|-----BEGIN)"
_CONTEXT_CHARS = 40
_PRECEDING_CONTEXT_PATTERNS = (
    rf"(?:(?:{_CREDENTIAL_WORD}|bearer)\W{{1,8}}|://\S*:)$",
    r"(?:commit|sha\d*|md5|checksum|digest|hash|etag|uuid|[\W_]id|revision|integrity)\W{1,8}$",
    r"(?:public|cache|sort|partition|page|idempotency).?(?:key|token)\W{1,8}$",
)
_PLACEHOLDER_PATTERN = r"(?<![.@\w])(?:example|sample|dummy|fake|placeholder)\b"
_PATH_PATTERNS = (
    r"test|spec|docs?\b|example|sample|readme|lock|\.md$",
    r"\.env|config|deploy|secret|\.ya?ml$",
)
# Offsets are pre-aggregated in chunks of this many candidates to avoid quadratic time on texts with many matches.
_RUN = 256


class SecretForest(NamedTuple):
    """Decision trees compiled to SQL over a ``features`` array, with the dictionary used in training."""

    trees: tuple[str, ...]
    dictionary: tuple[str, ...]


def fit_secret_forest(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    max_findings: int = MAX_FINDINGS,
) -> SecretForest:
    """Train a forest on up to ``max_findings`` candidates from rows of ``text``, ``path`` and ``is_secret``.

    Each candidate inherits its row's label. Rows without a label or a candidate are ignored. With no
    training examples, nothing can be ruled out, so the forest classifies every candidate as a secret.
    """
    labelled = findings.filter(col("is_secret").isNotNull()).select(
        "text", "path", "is_secret"
    )
    candidates = _with_candidates(
        materialize(labelled, "findings"), col("path"), dictionary
    )
    examples = candidates.select(
        col("row.is_secret").cast("double").alias("label"),
        explode("features").alias("row"),
    )
    examples = materialize(
        examples.orderBy(xxhash64("row", "label")).limit(max_findings), "examples"
    )
    if examples.isEmpty():
        return SecretForest(("1",), tuple(dictionary))
    classifier = RandomForestClassifier(
        numTrees=TREES, maxDepth=TREE_DEPTH, featureSubsetStrategy="0.5", seed=1
    )
    model = classifier.fit(
        examples.select("label", array_to_vector("row").alias("features"))
    )
    trees = (
        _tree_to_sql(iter(tree.toDebugString.splitlines()[1:])) for tree in model.trees
    )
    return SecretForest(tuple(trees), tuple(dictionary))


def scan_secrets(
    docs: DataFrame, forest: SecretForest, path: str | None = None
) -> DataFrame:
    """Scan ``text`` for secrets, adding a ``findings`` array and a ``redacted`` copy of the text.

    Each finding has a zero-based ``start`` and a ``length`` in characters, a ``score`` (the fraction of
    trees voting for it) and ``is_secret`` (score >= 0.5). ``path`` names the source path column. Texts
    are never truncated. A null text has no findings and stays null, and a null path is treated as
    empty. All rows are preserved, and existing ``findings`` and ``redacted`` columns are replaced.
    """
    scanned = _with_candidates(
        docs, quoted_col(path) if path else lit(""), forest.dictionary
    )
    votes_sql = " + ".join(forest.trees)
    scanned = scanned.withColumns(
        {
            "scores": expr(
                f"transform(features, features -> ({votes_sql}) / {len(forest.trees)})"
            ),
            "steps": expr(
                "transform(matches, (match, i) -> length(gaps[i]) + length(match))"
            ),
        }
    ).withColumn(
        "runs",
        expr(
            f"transform(sequence(0, size(steps), {_RUN}), i -> {_slice_sum_sql('steps', 'i', _RUN)})"
        ),
    )
    end_sql = f"{_slice_sum_sql('runs', 0, f'int(i / {_RUN})')} + {_slice_sum_sql('steps', f'i - i % {_RUN}', f'i % {_RUN} + 1')}"
    findings_sql = f"""transform(values, (value, i) -> struct(
        {end_sql} - length(value) AS start, length(value) AS length, scores[i] AS score, scores[i] >= 0.5 AS is_secret))"""
    segment_sql = (
        f"concat(leads[i], IF(scores[i] >= 0.5, '{REDACTION}', value), gaps[i + 1])"
    )
    redacted_sql = f"concat(gaps[0], array_join(transform(values, (value, i) -> {segment_sql}), ''))"
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("findings", "redacted")
    ]
    return scanned.select(
        *passthrough_cols,
        expr(findings_sql).alias("findings"),
        expr(redacted_sql).alias("redacted"),
    )


def redact_secrets(
    docs: DataFrame, forest: SecretForest, path: str | None = None
) -> DataFrame:
    """Replace every secret in ``text`` with ``[SECRET]``, preserving all rows and columns."""
    path_col = quoted_col(path) if path else lit("")
    scanned = scan_secrets(
        docs.select(struct("*").alias("whole"), "text", path_col.alias("path")),
        forest,
        "path",
    )
    return scanned.select(
        col("whole").withField("text", col("redacted")).alias("whole")
    ).select("whole.*")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's candidate and secret counts, findings and redacted text."""
    scanned = scan_secrets(
        DOCUMENTS.load(spark, data_dir),
        fit_secret_forest(starter_findings(spark)),
        "source",
    )
    return scanned.selectExpr(
        "doc_id",
        "size(findings) AS n_candidates",
        "size(filter(findings, finding -> finding.is_secret)) AS n_secrets",
        "findings",
        "redacted",
    )


def _with_candidates(
    df: DataFrame, path: Column, dictionary: Sequence[str]
) -> DataFrame:
    """Return each ``row`` with its ``matches``, surrounding ``gaps``, ``leads``, ``values`` and ``features``."""
    matches = regexp_extract_all(coalesce("text", lit("")), lit(_CANDIDATE_PATTERN), 0)
    path = lower(coalesce(path.cast("string"), lit("")))
    df = df.select(
        struct("*").alias("row"),
        "text",
        path.alias("path"),
        evaluate_once(matches).alias("matches"),
    )
    gaps = when(size("matches") > 0, split("text", _CANDIDATE_PATTERN)).otherwise(
        F.array("text")
    )
    values = transform(
        "matches", lambda match: regexp_replace(match, _VALUE_PREFIX_PATTERN, "")
    )
    prefixes = zip_with(
        "matches",
        "values",
        lambda match, value: left(match, F.length(match) - F.length(value)),
    )

    def extract_features(value: Column, index: Column) -> Column:
        before = concat(
            substring(col("gaps")[index], -_CONTEXT_CHARS, _CONTEXT_CHARS),
            col("leads")[index],
        )
        after = substring(col("gaps")[index + 1], 1, _CONTEXT_CHARS)
        return _features(value, lower(before), lower(after), col("path"), dictionary)

    df = df.withColumns({"gaps": gaps, "values": values}).withColumn("leads", prefixes)
    return df.withColumn("features", transform("values", extract_features))


def _features(
    value: Column,
    before: Column,
    after: Column,
    path: Column,
    dictionary: Sequence[str],
) -> Column:
    length = F.length(value)
    dictionary_pattern = "|".join(
        re.escape(word.lower()) for word in sorted(dictionary, key=len, reverse=True)
    )
    features = [
        length,
        (regexp_count(value, lit("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+")) - 1) / length,
        regexp_count(value, lit("[a-zA-Z](?=[0-9])|[0-9](?=[a-zA-Z])")) / length,
        regexp_count(value, lit(r"(.)(?=\1)")) / length,
        1 - F.length(regexp_replace(lower(value), dictionary_pattern, "")) / length,
        value.rlike(_ISSUER_PATTERN),
        *(path.rlike(pattern) for pattern in _PATH_PATTERNS),
        *(before.rlike(pattern) for pattern in _PRECEDING_CONTEXT_PATTERNS),
        concat_ws(" ", before, after).rlike(_PLACEHOLDER_PATTERN),
    ]
    return F.array(*(feature.cast("double") for feature in features))


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Compile the next subtree in the ``toDebugString`` lines to a SQL expression that predicts 0 or 1."""
    line = next(lines).strip()
    if leaf := re.fullmatch(r"Predict: (\d)\.0", line):
        return leaf[1]
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_to_sql(lines)
    _ = next(lines)
    right_sql = _tree_to_sql(lines)
    return f"IF(features[{feature}] <= {threshold}D, {left_sql}, {right_sql})"


def _slice_sum_sql(array: str, start: str | int, length: str | int) -> str:
    return f"aggregate(slice({array}, {start} + 1, {length}), 0, (total, part) -> total + part)"
