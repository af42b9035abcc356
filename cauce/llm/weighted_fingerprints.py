"""Document fingerprints by consistent weighted sampling.

A text is a bag of word pairs weighted by how often they occur. For each of
``SAMPLES`` positions every pair draws two gamma variates and a uniform one
from its hash, and the pair with the least value is the text's sample there.
Two texts have the same sample with a probability equal to the generalised
Jaccard similarity of their bags: the sum of the smaller weights over the sum
of the larger ones.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 32
# Gamma variates come from a table of this many equally likely values.
GAMMA_STEPS = 1024
WORD = r"[^\x20\x09-\x0D]+"


def gamma_quantiles(steps: int = GAMMA_STEPS) -> list[float]:
    """Quantiles of the Gamma(2, 1) distribution in the middle of each step."""
    found, x = [], 0.0
    for i in range(steps):
        p = (i + 0.5) / steps
        x = max(x, math.sqrt(p))
        for _ in range(60):  # Newton's method on 1 - (1 + x) exp(-x) = p
            step = (1 - (1 + x) * math.exp(-x) - p) / (x * math.exp(-x))
            x -= step
            if abs(step) < 1e-13 * x:
                break
        found.append(x)
    return found


def _table(values: Sequence[float]) -> Column:
    # One string, which the optimizer turns into a constant array.
    return F.split(F.lit(",".join(f"{v:.7g}" for v in values)), ",").cast("array<double>")


def word_pairs(text: Column) -> Column:
    """Hashes of a text's neighbouring words; the last word pairs with the
    end, so that a single word counts. Null and empty texts have none."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    following = F.concat(F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), F.array(F.lit("")))
    return F.when(F.size(words) > 0, F.zip_with(words, following, lambda a, b: F.xxhash64(a, b)))


def fingerprints(rows: DataFrame, keys: Sequence[str], text: str = "text", samples: int = SAMPLES) -> DataFrame:
    """The ``keys`` and ``fingerprint``, an array of ``samples`` numbers, of
    each row's whole text. Keys must tell rows apart: rows with equal keys are
    one text in pieces. Rows without words have a fingerprint of zeros. The
    work needs no shuffle if ``rows`` are partitioned by some of the keys.
    """
    terms = rows.select(*keys, F.explode_outer(word_pairs(F.col(text))).alias("term"))
    weighted = terms.groupBy(*keys, "term").agg(F.log(F.count("*")).alias("log_weight"))
    gamma = gamma_quantiles()
    spread, level = _table(gamma), _table([math.log(g) for g in gamma])

    def least(i: int) -> Column:
        draw = F.xxhash64("term", F.lit(i))
        r = spread[draw.bitwiseAND(F.lit(GAMMA_STEPS - 1)).cast("int")]
        c = level[F.shiftrightunsigned(draw, 10).bitwiseAND(F.lit(GAMMA_STEPS - 1)).cast("int")]
        b = F.shiftrightunsigned(draw, 20) * F.lit(2.0 ** -44)
        # Most pairs occur once, which needs no division.
        value = F.when(F.col("log_weight") == 0, c - r * (1 - b)).otherwise(c - r * (F.floor(F.col("log_weight") / r + b) - b + 1))
        return F.min(F.when(F.col("term").isNotNull(), value)).alias(f"s{i}")

    sampled = weighted.groupBy(*keys).agg(*[least(i) for i in range(samples)])
    # A value's hash stands for the pair and weight that gave it.
    signs = [F.when(F.col(f"s{i}").isNull(), 0).otherwise(F.hash(f"s{i}")) for i in range(samples)]
    return sampled.select(*keys, F.array(*signs).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Estimated similarity of two fingerprints' texts, from 0 to 1."""
    equal = F.zip_with(a, b, lambda x, y: F.when(x == y, 1.0).otherwise(0.0))
    return F.aggregate(equal, F.lit(0.0), lambda total, x: total + x) / F.size(a)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as lowercase hex digits, eight for each sample."""
    digits = F.transform(fingerprint, lambda x: F.lpad(F.hex(x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))
    return F.lower(F.array_join(digits, ""))
