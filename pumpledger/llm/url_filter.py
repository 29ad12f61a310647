"""URL filtering by logistic regression on hashed character n-grams of host and path.

The model is trained on a small table of labelled URLs and generalises to unlisted hosts. A short
list of allow and block rules overrides its predictions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    when,
)

from pumpledger.llm.batches import map_texts, utf8_bytes
from pumpledger.llm.frames import ascii_lower, sample_per_label
from pumpledger.llm.linear import SparseRows, minimise, sigmoid, concat_features
from pumpledger.llm.words import Words

ALLOW, BLOCK = "allow", "block"

_HASH_BITS = 16
_NGRAMS = (3, 4, 5)
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow or block rule matching a lower-case host (or its subdomains) and a path prefix."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    return ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH, 2), lit(""))


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression model with host n-gram weights followed by path n-gram weights."""

    weights: np.ndarray
    intercept: float

    def block_probability(self, url: Column) -> Column:
        """Return the predicted probability that the URL should be blocked."""
        return map_texts(_host_and_path(url), self._probabilities, "double")

    def _probabilities(self, addresses: list[bytes]) -> np.ndarray:
        return sigmoid(
            _extract_features(addresses).times(self.weights) + self.intercept
        )


def fit_url_model(
    labelled_df: DataFrame,
    *,
    urls_per_label: int = 5_000,
    penalty: float = 0.02,
    steps: int = 200,
) -> UrlModel:
    """Train on ``url`` and the boolean label ``blocked``, dropping rows where either is null.

    Samples at most ``urls_per_label`` URLs per label. With no training data, every URL scores 0.5.
    """
    train_df = labelled_df.select("url", "blocked").dropna()
    train_df = train_df.select(
        utf8_bytes(_host_and_path(col("url"))).alias("address"), "blocked"
    )
    sample = sorted(
        sample_per_label(train_df, "address", "blocked", urls_per_label).collect()
    )
    features = _extract_features([row.address for row in sample])
    is_blocked = np.array([row.blocked for row in sample], float)
    num_features = 2 << _HASH_BITS

    def gradient(parameters: np.ndarray) -> np.ndarray:
        weights = parameters[:-1]
        intercept = parameters[-1]
        errors = sigmoid(features.times(weights) + intercept) - is_blocked
        return np.append(
            features.gradient(errors, num_features) + penalty * weights, errors.sum()
        )

    fitted_params = minimise(gradient, np.zeros(num_features + 1), steps, rate=0.2)
    return UrlModel(fitted_params[:-1], float(fitted_params[-1]))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    *,
    threshold: float = 0.5,
    key: str = "page_id",
) -> DataFrame:
    """Return the key, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` for each ``url``.

    The longest matching rule takes precedence, with ties going to the first listed. If no rule
    matches, a score above the threshold blocks the URL. A null URL is classified with an empty host
    and path. There is no shuffle, so host skew and duplicate rows need no special handling.
    """
    url = col("url")
    host = col("host")
    path = col("path")
    scored_df = pages.select(
        key,
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        model.block_probability(url).alias("score"),
    )
    rule_matches = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    prediction = array(
        lit(None), when(col("score") > threshold, BLOCK).otherwise(ALLOW)
    )
    decision = coalesce(*rule_matches, prediction)
    return scored_df.select(
        key,
        host,
        path,
        decision[0].alias("rule"),
        decision[1].alias("verdict"),
        "score",
    )


def _host_and_path(url: Column) -> Column:
    return concat(url_host(url), url_path(url))


def _extract_features(addresses: list[bytes]) -> SparseRows:
    """Build hashed character n-gram features.

    Host and path are normalised separately so that a long path cannot outweigh its host.
    """
    parts = [
        b".%b." % part for address in addresses for part in address.partition(b"/")[::2]
    ]
    words = Words(parts, lambda character: not character.isspace())
    word_indices = np.arange(len(words.hashes))
    word_ids, hashes = concat_features(
        words.ngrams(word_indices, length) for length in _NGRAMS
    )
    part_ids = words.text_of[word_ids]
    cols = (part_ids % 2 << _HASH_BITS) + (hashes >> 64 - _HASH_BITS).view(np.int64)
    return SparseRows(
        len(addresses), part_ids // 2, cols, np.bincount(part_ids)[part_ids] ** -0.5
    )
