"""Allow or block web pages by URL, matching all rules at once with a bit-parallel automaton.

*Site rules* specify a host (including subdomains) and a path prefix. They are first matched against the raw URL.
If none matches, the canonical URL is checked against the site rules and then the *glob rules*, so a port, user name,
upper case, percent-encoding or ``..`` cannot bypass a rule. URLs are parsed with Spark expressions. The automata are
bounded in size and broadcast, so pages are classified map-side and large sites cause no data skew.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklore.llm.sharing import share
from tracklore.llm.texts import Texts
from tracklore.llm.wildcards import NO_MATCH, WildcardAutomaton, escape_pattern

ALLOW, BLOCK = "allow", "block"

_DECISION_TYPE = pa.struct(
    {"rule": pa.string(), "pattern": pa.string(), "verdict": pa.string()}
)
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class SiteRule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host.translate(_ASCII_LOWER) + self.path

    def globs(self) -> list[str]:
        host = escape_pattern(self.host.translate(_ASCII_LOWER))
        paths = [f"{escape_pattern(self.path)}**"] if self.path else ["", "/**"]
        return [
            f"{subdomains}{host}{path}" for path in paths for subdomains in ("", "*.")
        ]


class GlobRule(NamedTuple):
    """Matches ``pattern`` against the entire canonical URL; see ``WildcardAutomaton`` for the syntax."""

    verdict: str
    pattern: str


# Common exclusions for a text corpus: adult and gambling hosts, pages behind a login, and non-prose files.
BLOCKED_HOST_WORDS = ("adult", "betting", "casino", "poker", "porn", "xxx")
BLOCKED_FOLDERS = ("cart", "checkout", "login", "signin", "wp-admin")
BLOCKED_EXTENSIONS = (
    "apk",
    "css",
    "exe",
    "gif",
    "jpeg",
    "jpg",
    "js",
    "mp[34]",
    "png",
    "zip",
)

COMMON_BLOCK_RULES = (
    *(
        GlobRule(BLOCK, f"{prefix}{word}[-.0-9]*/**")
        for word in BLOCKED_HOST_WORDS
        for prefix in ("", "*[-.0-9]")
    ),
    *(
        GlobRule(BLOCK, f"**/{folder}{suffix}")
        for folder in BLOCKED_FOLDERS
        for suffix in ("", "/**")
    ),
    *(GlobRule(BLOCK, f"*/**.{extension}") for extension in BLOCKED_EXTENSIONS),
)


@dataclass(frozen=True)
class UrlPolicy:
    """URL filtering rules. The longest match in ``sites`` applies (block wins ties), else the first in ``globs``.

    Canonical URLs are lower case, so globs should be too. URLs that match no rule get the ``default`` verdict.
    """

    sites: Sequence[SiteRule] = ()
    globs: Sequence[GlobRule] = COMMON_BLOCK_RULES
    default: str = ALLOW

    def __post_init__(self):
        if invalid := {
            self.default,
            *(rule.verdict for rule in (*self.sites, *self.globs)),
        } - {ALLOW, BLOCK}:
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {sorted(invalid)}")
        if invalid := [
            site
            for site in self.sites
            if not site.host or "/" in site.host or site.path[:1] not in "/"
        ]:
            raise ValueError(
                f"a site has a host without slashes and a path that starts with one, unlike {invalid}"
            )


def classify_urls(pages: DataFrame, policy: UrlPolicy = UrlPolicy()) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``canonical_url`` and the matched ``pattern``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path
    continues up to a ``?`` or ``#``. ``rule`` is the name of the site rule matching that host and path, if any.

    A URL that is null, empty or lacks ``://`` has an empty host, path and canonical form; it gets the default verdict
    unless a glob matches the empty string. URLs are never truncated. Rows with null or duplicate ids are classified
    independently, extra columns are ignored, and empty input produces empty output.
    """
    host, path = _parse_host_and_path(F.col("url"))
    parsed = pages.select(
        F.col("page_id").cast("bigint"), host.alias("host"), path.alias("path")
    )
    parsed = parsed.withColumn(
        "canonical_url", canonical_url(F.col("host"), F.col("path"))
    )
    classified = parsed.withColumn(
        "by",
        _evaluate_policy(
            pages, policy, F.concat("host", "path"), F.col("canonical_url")
        ),
    )
    return classified.select(
        "page_id",
        "host",
        "path",
        "by.rule",
        "by.verdict",
        "canonical_url",
        "by.pattern",
    )


def drop_blocked_pages(pages: DataFrame, policy: UrlPolicy = UrlPolicy()) -> DataFrame:
    """Return the rows that ``classify_urls`` allows, preserving all columns."""
    host, path = _parse_host_and_path(F.col("url"))
    return pages.filter(
        _evaluate_policy(
            pages, policy, F.concat(host, path), canonical_url(host, path)
        )["verdict"]
        == ALLOW
    )


def canonical_url(host: Column, path: Column) -> Column:
    """Return the percent-decoded, lowercased host and path.

    User info, the port, trailing dots in the host and empty segments are removed, and ``.`` and ``..`` are resolved.
    """
    hostname = F.regexp_replace(
        _percent_decode(F.substring_index(host, "@", -1)), r":[0-9]*+\z", ""
    )
    decoded_path = F.regexp_replace(
        F.concat(F.lit("/"), _percent_decode(path)), r"[/\\]++", "/"
    )

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.array_append(acc, segment))
        )

    # A path ending in a dot segment refers to a directory.
    segments = F.split(F.regexp_replace(decoded_path, r"/\.\.?\z", "$0/"), "/")
    resolved = F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), resolve_segment), "/"
    )
    url = F.concat(
        F.rtrim(hostname, F.lit(".")),
        F.when(decoded_path.contains("/."), resolved).otherwise(decoded_path),
    )
    return F.when(host == "", "").otherwise(F.lower(url))


def _parse_host_and_path(url: Column) -> tuple[Column, Column]:
    text = F.coalesce(url.cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(text, r"://([^/?#]*+)([^?#]*+)", group) for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _percent_decode(text: Column) -> Column:
    """Decode percent escapes, preserving plus signs and percent signs that do not start a valid escape."""
    escaped = F.replace(
        F.regexp_replace(text, r"%(?!\p{XDigit}{2})", "%25"), F.lit("+"), F.lit("%2B")
    )
    return F.when(text.contains("%"), F.url_decode(escaped)).otherwise(text)


def _evaluate_policy(
    pages: DataFrame, policy: UrlPolicy, raw: Column, canonical: Column
) -> Column:
    broadcast_policy = share(pages.sparkSession, _CompiledPolicy(policy))

    @F.arrow_udf("rule string, pattern string, verdict string")
    def classify_batch(raw_urls: pa.Array, canonical_urls: pa.Array) -> pa.Array:
        return broadcast_policy.value.decide(raw_urls, canonical_urls)

    return classify_batch(raw, canonical)


class _CompiledPolicy:
    """Automata for raw and canonical URLs, with a lookup table from pattern index to decision."""

    def __init__(self, policy: UrlPolicy):
        sites = sorted(
            policy.sites,
            key=lambda site: (-len(site.name), site.verdict == ALLOW, site.name),
        )
        raw_rules = [
            (site.name, glob, site.verdict) for site in sites for glob in site.globs()
        ]
        canonical_rules = [
            (None, glob.lower(), verdict) for _, glob, verdict in raw_rules
        ]
        canonical_rules += [(None, rule.pattern, rule.verdict) for rule in policy.globs]
        self._written = WildcardAutomaton([glob for _, glob, _ in raw_rules])
        self._canonical = WildcardAutomaton([glob for _, glob, _ in canonical_rules])
        # Store the default just before the canonical rules, so a canonical ``NO_MATCH`` (-1) resolves to it.
        self._decisions = pa.array(
            [*raw_rules, (None, None, policy.default), *canonical_rules], _DECISION_TYPE
        )
        self._first_canonical = len(raw_rules) - NO_MATCH

    def decide(self, raw: pa.Array, canonical: pa.Array) -> pa.Array:
        matches = self._written.first_matches(Texts.of(raw))
        unmatched = np.flatnonzero(matches == NO_MATCH)
        matches[unmatched] = self._first_canonical + self._canonical.first_matches(
            Texts.of(canonical.take(unmatched))
        )
        return self._decisions.take(matches)
