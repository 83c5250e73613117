"""Finding credentials, and telling published examples from leaks by who holds them. Built-in functions only.

Patterns propose candidates. The hash of each candidate's value is then counted over the whole corpus by distinct
repositories and owners: a value that many owners hold was copied from a manual, while a random-looking value that
one owner holds is probably in use. The values themselves are never stored or shuffled.

A null owner or repository counts as one more, unknown, owner or repository. Repeated rows change no count.
"""

from dataclasses import dataclass
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxmill.llm.bloom import join_decisions
from voxmill.llm.documents import document_id, document_key, document_text
from voxmill.llm.salting import salted_join
from voxmill.llm.spans import let, redact, prefix_scan
from voxmill.scratch import materialize

EXAMPLE = "example"
LIVE = "live"
UNCLEAR = "unclear"


class SecretRule(NamedTuple):
    """Matches are leftmost and do not overlap. The value is a group that ends the match and is long enough."""

    kind: str
    pattern: str
    value_group: int = 0
    min_value_length: int = 0


# Matches of these rules are secrets by their form alone.
FORMAT_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Any long run of key characters. It is a secret only if it turns out to be live.
OPAQUE_RULE = SecretRule("opaque", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}")
FORMAT_KINDS = [rule.kind for rule in FORMAT_RULES]

# What people write in place of a real credential.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|your|123456|abcdef|(.)\1{5}"
)


@dataclass(frozen=True)
class OwnershipConfig:
    """The columns that say whose a document is, and how widely a value must be held to be an example."""

    owner: str = "source"
    repository: str = "doc_id"
    min_example_owners: int = 3
    min_example_repositories: int = 5
    max_live_owners: int = 1

    def verdict(self) -> Column:
        owners = F.col("n_owners")
        repositories = F.col("n_repositories")
        is_widespread = (owners >= self.min_example_owners) & (
            repositories >= self.min_example_repositories
        )
        is_live = (owners <= self.max_live_owners) & F.col("looks_live")
        return F.when(is_widespread, EXAMPLE).when(is_live, LIVE).otherwise(UNCLEAR)


def _is_likely_real_secret(value: Column) -> Column:
    """Generated keys change between digits, capitals and small letters every few characters; words do not."""
    n_runs = F.regexp_count(value, F.lit("[A-Z]+[a-z]*|[a-z]+|[0-9]+"))
    is_generated = (
        value.rlike("[0-9]") & value.rlike("[A-Za-z]") & (4 * n_runs >= F.length(value))
    )
    return (is_generated | value.startswith("AKIA")) & ~value.rlike(
        _PLACEHOLDER_PATTERN
    )


def _find_candidates(text: Column, rule: SecretRule) -> Column:
    """A rule's matches with their places, which follow from the lengths of the matches and of the gaps."""

    def candidate(match: Column, end: Column) -> Column:
        value = (
            F.regexp_extract(match, rule.pattern, rule.value_group)
            if rule.value_group
            else match
        )
        fields = {
            "kind": F.lit(rule.kind),
            "start": end - F.length(match),
            "value_start": end - F.length(value),
            "end": end,
            "value_sha256": F.sha2(value, 256),
            "looks_live": _is_likely_real_secret(value),
        }
        return F.struct(*(field.alias(name) for name, field in fields.items()))

    def counts(found: Column) -> Column:
        return (
            found.looks_live
            if rule is OPAQUE_RULE
            else found.end - found.value_start >= rule.min_value_length
        )

    def locate(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            add,
        )
        return F.when(
            F.size(matches) > 0, F.filter(F.zip_with(matches, ends, candidate), counts)
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(rule.pattern), 0), locate)


def _count_owners(occurrences: DataFrame) -> DataFrame:
    """Each step combines before it shuffles, so neither a common value nor a large owner fills a task."""
    n_occurrences = F.sum("n_occurrences").alias("n_occurrences")
    return (
        occurrences.groupBy("value_sha256", "owner", "repository")
        .agg(F.count("*").alias("n_occurrences"))
        .groupBy("value_sha256", "owner")
        .agg(F.count("*").alias("n_repositories"), n_occurrences)
        .groupBy("value_sha256")
        .agg(
            F.count("*").alias("n_owners"),
            F.sum("n_repositories").alias("n_repositories"),
            n_occurrences,
        )
    )


def _scan(docs: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    candidates = F.concat(
        *(
            _find_candidates(document_text(), rule)
            for rule in (*FORMAT_RULES, OPAQUE_RULE)
        )
    )
    scanned = docs.select(
        F.monotonically_increasing_id().alias("row"),
        document_id(),
        document_key(),
        F.col(ownership.owner).cast("string").alias("owner"),
        F.col(ownership.repository).cast("string").alias("repository"),
        candidates.alias("candidates"),
    )
    scanned = materialize(scanned, "candidates")
    occurrences = scanned.select(
        "row", "doc_id", "key", "owner", "repository", F.inline("candidates")
    )
    holders = materialize(_count_owners(occurrences), "holders")

    finding = F.struct(
        "start",
        "kind",
        "value_start",
        "end",
        "value_sha256",
        "n_owners",
        "n_repositories",
        "verdict",
    )
    is_secret = F.col("kind").isin(FORMAT_KINDS) | (F.col("verdict") == LIVE)
    judged = (
        salted_join(occurrences, holders, "value_sha256", "n_occurrences")
        .withColumn("verdict", ownership.verdict())
        .groupBy("row", "doc_id", "key")
        .agg(F.sort_array(F.collect_list(F.when(is_secret, finding))).alias("secrets"))
    )
    clean = scanned.filter(F.size("candidates") == 0).select(
        "row", "doc_id", "key", F.array().alias("secrets")
    )
    return judged.unionByName(clean)


def scan_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """For each row, ``doc_id`` and its ``secrets`` in order. The texts are read once.

    A secret has ``start, kind, value_start, end, value_sha256, n_owners, n_repositories`` and a ``verdict``:
    ``example`` if it is widely copied, ``live`` if it is one owner's and looks generated, or else ``unclear``.
    """
    return _scan(docs, ownership).select("doc_id", "secrets")


def secret_value_spans(secrets: Column, kind: str) -> Column:
    """The values of secrets, without the names that they are assigned to, as spans of one kind."""
    return F.transform(
        secrets,
        lambda it: F.struct(
            F.lit(kind).alias("kind"),
            it.value_start.alias("start"),
            it.end.alias("end"),
        ),
    )


def redact_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    marker: str = "[SECRET]",
) -> DataFrame:
    """All rows, with a marker in place of each secret value that is not a widely copied example.

    ``n_chars``, if there is such a column, follows a changed text. Other rows are unchanged, null texts too.
    """
    hidden = secret_value_spans(
        F.filter("secrets", lambda secret: secret.verdict != EXAMPLE), "hidden"
    )
    decisions = (
        _scan(docs, ownership)
        .select("key", hidden.alias("hidden"))
        .filter(F.size("hidden") > 0)
    )
    concerned, others = join_decisions(
        docs, materialize(decisions.dropDuplicates(["key"]), "redactions")
    )

    row = F.col("row").withField("text", F.col("redacted"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.nvl2("hidden", F.length("redacted"), "row.n_chars")
        )
    redacted = concerned.withColumn(
        "redacted", redact(F.col("row.text"), F.col("hidden"), marker)
    )
    return others.union(redacted.select(row.alias("row")).select("row.*"))
