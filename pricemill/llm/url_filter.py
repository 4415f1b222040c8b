"""Allow or block pages using site-level rules and a blocklist of individual URLs.

The rules are configuration and are inlined in the query plan. The blocklist is a table of any size.
A Bloom filter of its canonical URLs rules out nearly all pages map-side. Only candidate matches are
shuffled to a hash join with the blocklist, which removes the false positives.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    struct,
    when,
)

from pricemill.functions.binding import with_pushdown_barrier
from pricemill.llm.blocked_bloom import BITS_PER_KEY, MAX_BYTES, BlockedBloomFilter
from pricemill.llm.documents import unwrap_docs, wrap_docs
from pricemill.llm.url_parts import canonical_url, host_of, path_of
from pricemill.operators.staging import materialize

ALLOW = "allow"
BLOCK = "block"


class SiteRule(NamedTuple):
    """An allow or block rule for a `path` prefix on a lowercase `host` and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        """How results name the rule, as in `example.com/en/`."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL with this host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlFilter:
    """Site rules in precedence order, plus the URL blocklist and its Bloom filter."""

    rules: tuple[SiteRule, ...]
    listed: DataFrame
    bloom: BlockedBloomFilter

    @classmethod
    def of(
        cls,
        blocklist: DataFrame,
        rules: Sequence[SiteRule] = (),
        *,
        bits_per_url: float = BITS_PER_KEY,
        max_filter_bytes: int = MAX_BYTES,
    ) -> "UrlFilter":
        """Build a filter that blocks all variants of each `url` in `blocklist`; `rules` override it.

        Entries that are null or have no host are ignored, and the rest are deduplicated. The Bloom
        filter size only affects how many pages are shuffled, never a verdict.
        """
        if unknown := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
            raise ValueError(
                f"a rule must {ALLOW} or {BLOCK}, not {', '.join(sorted(unknown))}"
            )
        ranked = sorted(
            rules, key=lambda rule: (-len(rule.text), rule.verdict != BLOCK, rule.text)
        )
        canonical = blocklist.select(
            with_pushdown_barrier(canonical_url(_url())).alias("canonical_url")
        )
        blocked_urls = materialize(
            canonical.where("canonical_url IS NOT NULL").distinct()
        )
        bloom = BlockedBloomFilter.of(blocked_urls, bits_per_url, max_filter_bytes)
        return cls(tuple(ranked), blocked_urls, bloom)

    def judge(self, pages: DataFrame) -> DataFrame:
        """Add `host`, `path`, `canonical_url`, `listed`, `rule` and `verdict` to each row.

        The longest rule matching a page's `url` applies, and block rules win ties. If none matches,
        `rule` is null and the page is blocked if it is on the blocklist. A URL that is null or
        lacks `://` has an empty host and path and is allowed. Duplicate rows are each evaluated.
        """
        url_parts = struct(
            host_of(_url()).alias("host"),
            path_of(_url()).alias("path"),
            canonical_url(_url()).alias("canonical_url"),
        )
        rows = self._with_listed(wrap_docs(pages, inline(array(url_parts))))
        list_verdict = when(col("listed"), BLOCK).otherwise(ALLOW)
        results = {name: name for name in ("host", "path", "canonical_url", "listed")}
        results |= {
            "rule": "deciding.text",
            "verdict": coalesce("deciding.verdict", list_verdict),
        }
        return unwrap_docs(rows.withColumn("deciding", self._deciding_rule()), results)

    def drop_blocked(self, pages: DataFrame) -> DataFrame:
        """Return the rows that `judge` allows, preserving all input columns."""
        verdicts = self.judge(wrap_docs(pages, col("url")))
        return verdicts.where(col("verdict") == ALLOW).select("doc.*")

    def _with_listed(self, rows: DataFrame) -> DataFrame:
        """Add the `listed` flag. AQE splits join partitions skewed by a very frequent URL."""
        is_candidate = self.bloom.might_contain(col("canonical_url"))
        blocklist = self.listed.withColumn("listed", lit(True)).hint("shuffle_hash")
        checked = rows.where(is_candidate).join(blocklist, "canonical_url", "left")
        unlisted = rows.where(~is_candidate)
        return checked.unionByName(unlisted, allowMissingColumns=True).fillna(
            False, ["listed"]
        )

    def _deciding_rule(self) -> Column:
        def match_rule(rule: SiteRule) -> Column:
            result = struct(
                lit(rule.text).alias("text"), lit(rule.verdict).alias("verdict")
            )
            return when(rule.fits(col("host"), col("path")), result)

        no_rule = lit(None).cast("struct<text: string, verdict: string>")
        return coalesce(*map(match_rule, self.rules), no_rule)


def _url() -> Column:
    return make_valid_utf8(col("url").cast("string"))
