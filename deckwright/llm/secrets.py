"""Secret scanning that uses ownership counts to distinguish copied examples from live credentials.

Regex rules find candidates, then distinct repositories and owners are counted per candidate hash
across the corpus. A key from documentation appears under many owners, a leaked key under only one.
Only built-in Spark functions are used.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deckwright.llm.columns import sanitize_text, replace_spans, text_hash
from deckwright.operators.joins import skew_join
from deckwright.session import materialize

SECRETS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, verdict: string,"
    " n_owners: long, n_repositories: long, value_start: long>>"
)


@dataclass(frozen=True)
class Rule:
    """A detection rule whose `pattern` ends with its only capture group, the candidate secret.

    Candidates shorter than `min_length` are dropped. Every match must contain one of `literals`
    and a match of `hint`. These prefilters are much cheaper than the pattern and reject most texts.
    """

    kind: str
    pattern: str
    min_length: int
    literals: tuple[str, ...] = ("",)
    hint: str | None = None

    def occurs_in(self, text: Column) -> Column:
        prefilter = reduce(or_, map(text.contains, self.literals))
        if self.hint:
            prefilter &= text.rlike(self.hint)
        return prefilter & text.rlike(self.pattern)


# These rules identify credentials by format, so matches are reported regardless of ownership.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        literals=(":", "="),
    ),
    Rule("access", r"(AKIA[A-Z0-9]{16,})", 20, literals=("AKIA",)),
    Rule("hex", r"([0-9a-f]{24,})", 24),
)
# Any long token in which a letter follows a digit twice. Ownership determines if it is a secret.
BARE_TOKEN_RULE = Rule(
    "owned",
    r"(?<![\w+-])(?=[\w+-]{16})(?=(?>[\w+-]*?\d[A-Za-z]){2})([\w+-]+)",
    16,
    hint=r"\d[A-Za-z]",
)
RULES = (*BASE_RULES, BARE_TOKEN_RULE)

# Keywords that indicate a placeholder value.
_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|xxxx"
_MIN_DISTINCT_CHARACTERS = 5


def scan_secrets(
    docs: DataFrame,
    *,
    text: str = "text",
    owner: str = "source",
    repository: str = "doc_id",
    example_owners: int = 3,
    example_repositories: int = 5,
) -> DataFrame:
    """Add a `secrets` column of findings to `docs`, sorted by start offset and then `RULES` order.

    Each finding has a `kind`, the `start` and exclusive `end` of the match in code points, the
    `value_start` offset of the secret after any assignment prefix, the `n_owners` and
    `n_repositories` that have the same value anywhere in `docs`, and a `verdict`:

    - `example`: has at least `example_owners` owners and `example_repositories` repositories;
    - `placeholder`: not widely copied, but clearly a dummy value;
    - `live`: looks real and has one owner;
    - `shared`: looks real and has a few owners, such as a leaked key in a forked repository.

    All base rule matches are reported. A bare token is reported, as kind `owned`, only if it is
    live or shared and is not contained in the value of a base match.

    Null or empty text has no findings. A null owner or repository counts as one distinct value.
    Duplicate rows are all returned but counted once. An existing `secrets` column is replaced.
    """
    has_match = reduce(or_, (rule.occurs_in(F.col(text)) for rule in RULES)).eqNullSafe(
        True
    )
    docs = docs.drop("secrets")
    matched_docs = materialize(
        docs.filter(has_match).select(
            F.struct("*").alias("row"),
            text_hash(text).alias("key"),
            F.col(owner).alias("owner"),
            F.col(repository).alias("repository"),
            F.concat(
                *(_find_matches(sanitize_text(text), rule) for rule in RULES)
            ).alias("matches"),
        )
    )
    verdict = (
        F.when(
            (F.col("n_owners") >= example_owners)
            & (F.col("n_repositories") >= example_repositories),
            "example",
        )
        .when(~F.col("looks_real"), "placeholder")
        .when(F.col("n_owners") == 1, "live")
        .otherwise("shared")
    )
    count_cols = "n_owners", "n_repositories"
    finding = F.struct("kind", "start", "end", "verdict", *count_cols, "value_start")
    sorted_findings = F.sort_array(
        F.collect_list(F.struct("start", "rule", finding.alias("finding")))
    )
    findings_df = (
        skew_join(
            _locate_candidates(matched_docs),
            _count_owners_and_repositories(matched_docs),
            "value_key",
        )
        .withColumn("verdict", verdict)
        .filter(
            (F.col("kind") != BARE_TOKEN_RULE.kind)
            | F.col("verdict").isin("live", "shared")
        )
        .groupBy("key")
        .agg(sorted_findings["finding"].alias("secrets"))
    )
    empty_findings = F.array().cast(SECRETS_SCHEMA)
    annotated_docs = skew_join(
        matched_docs.select("row", "key"), findings_df, "key", "left"
    )
    return annotated_docs.select(
        "row.*", F.coalesce("secrets", empty_findings).alias("secrets")
    ).union(docs.filter(~has_match).withColumn("secrets", empty_findings))


def redact_secrets(
    docs: DataFrame,
    *,
    text: str = "text",
    marker: str = "[SECRET]",
    skip_verdicts: tuple[str, ...] = (),
    **scan_options,
) -> DataFrame:
    """Replace each value found by `scan_secrets` with `marker`, preserving the columns of `docs`.

    Findings with a verdict in `skip_verdicts` are not redacted. Null text stays null.
    """
    default_cols = {"owner": "source", "repository": "doc_id"}
    ownership_cols = [
        F.col(scan_options.pop(option, default)).alias(option)
        for option, default in default_cols.items()
    ]
    packed_docs = docs.select(
        F.struct("*").alias("row"), F.col(text).alias("text"), *ownership_cols
    )
    scanned_docs = scan_secrets(
        packed_docs, owner="owner", repository="repository", **scan_options
    )
    to_redact = F.filter(
        "secrets", lambda finding: ~finding["verdict"].isin(*skip_verdicts)
    )
    value_spans = F.arrays_zip(
        to_redact["value_start"].alias("start"), to_redact["end"].alias("end")
    )
    redacted = F.col("row").withField(
        text, replace_spans(F.col("text"), value_spans, marker)
    )
    return scanned_docs.select(redacted.alias("row")).select("row.*")


def _find_matches(text: Column, rule: Rule) -> Column:
    """Return all matches of a rule, each with its end offset relative to the previous match's end."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, 1).alias("value"),
    )
    return F.transform(
        F.filter(parts, lambda part: part["match"].isNotNull()),
        lambda part, index: F.struct(
            F.lit(RULES.index(rule)).alias("rule"),
            F.lit(rule.kind).alias("kind"),
            index.alias("number"),
            (F.length(part["gap"]) + F.length(part["match"])).alias("advance"),
            F.length(part["match"]).alias("length"),
            F.length(part["value"]).alias("value_length"),
            (F.length(part["value"]) >= rule.min_length).alias("long_enough"),
            text_hash(part["value"]).alias("value_key"),
            _is_plausible_secret(part["value"]).alias("looks_real"),
        ),
    )


def _is_plausible_secret(value: Column) -> Column:
    num_distinct_chars = F.size(F.array_distinct(F.split(value, "")))
    return (num_distinct_chars >= _MIN_DISTINCT_CHARACTERS) & ~value.rlike(
        _PLACEHOLDER_PATTERN
    )


def _locate_candidates(matched_docs: DataFrame) -> DataFrame:
    """Return each distinct text's candidates and offsets. Window partitions cover a single text."""
    cumulative_window = Window.rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum("advance").over(
        cumulative_window.partitionBy("key", "rule").orderBy("number")
    )
    is_base = F.col("kind") != BARE_TOKEN_RULE.kind
    max_base_end = F.max(F.when(is_base, F.col("end")).otherwise(0))
    value_start_window = cumulative_window.partitionBy("key").orderBy(
        "value_start", "rule"
    )
    return (
        matched_docs.select("key", "matches")
        .dropDuplicates(["key"])
        .select("key", F.inline("matches"))
        .withColumn("end", end)
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("value_start", F.col("end") - F.col("value_length"))
        .filter("long_enough")
        .withColumn("reach", max_base_end.over(value_start_window))
        .filter(is_base | (F.col("end") > F.col("reach")))
    )


def _count_owners_and_repositories(matched_docs: DataFrame) -> DataFrame:
    """Count distinct owners and repositories per candidate, aggregating map-side at each step."""
    return (
        matched_docs.select(
            F.explode("matches.value_key").alias("value_key"), "owner", "repository"
        )
        .distinct()
        .groupBy("value_key", "owner")
        .agg(F.count("*").alias("repositories"))
        .groupBy("value_key")
        .agg(
            F.count("*").alias("n_owners"),
            F.sum("repositories").alias("n_repositories"),
        )
    )
