"""URL filtering with allow and block rules, falling back to a classifier trained on the rule-matched URLs."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from cinelake.llm.columns import pack_rows, unpack_rows, url_host, url_path
from cinelake.llm.url_model import fit_url_model

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest rule matching ``host`` and ``path``, or null if none does."""
    host, path = col("host"), col("path")
    match_exprs = (
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
        )
    )
    return coalesce(
        *match_exprs, lit(None).cast("struct<name: string, verdict: string>")
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], threshold: float = 0.5
) -> DataFrame:
    """Classify each page by ``url``, adding ``host``, ``path``, ``rule``, ``rejection`` and ``verdict`` columns.

    The longest matching rule sets the verdict, and block rules win ties. Rule-matched URLs are used to train a
    :class:`~cinelake.llm.url_model.UrlModel`, whose predicted probability is ``rejection``. If no rule matches,
    ``rule`` is null and the page is blocked when that probability exceeds ``threshold``.

    A URL that is null or lacks ``://`` has an empty host and path; a null URL is scored as an empty string. Duplicate
    rows are preserved in the output but deduplicated for training. The added columns overwrite any of the same name,
    and empty input produces empty output.
    """
    labelled = pack_rows(
        pages, url=col("url"), host=url_host("url"), path=url_path("url")
    )
    labelled = labelled.withColumn("ruling", _match_longest_rule(rules))
    model = fit_url_model(
        labelled.select("url", (col("ruling.verdict") == BLOCK).alias("is_rejected"))
    )
    return unpack_rows(
        model.with_rare_grams(labelled).withColumn(
            "rejection", model.rejection("url", "rare")
        ),
        host=col("host"),
        path=col("path"),
        rule=col("ruling")["name"],
        rejection=col("rejection"),
        verdict=coalesce(
            "ruling.verdict", when(col("rejection") > threshold, BLOCK).otherwise(ALLOW)
        ),
    )
