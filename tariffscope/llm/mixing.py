"""Mixing sources: sampling documents so that their tokens meet target shares.

Token totals per (source, language, topic) are scaled by iterative proportional
fitting until each of the three dimensions has its target shares. A document's
probability is its cell's fitted tokens over its actual ones, at most 1, in the
largest sample that meets the shares.

A value too scarce to fill its share in a sample of ``LEAST`` of the tokens is
taken whole, and the others make up for it in proportion. So rare values do not
set the size of the sample.

Targets name the values they treat apart; all others, NULL included, share what
is left, or keep their own share of the tokens where the targets leave nothing.
So the table of cells is as small as the targets, whatever the number of
sources, and is fitted on the driver.

A dimension can have one upper share for all its values instead. Then those with
more than twice that share of the tokens are brought to it, however they are named.
Where only a few values hold nearly all tokens, each may have as many as an ordinary
one of them, which is the smallest that, with all smaller ones, holds a tenth.

Defined results: a NULL text has no tokens; its document follows its cell's
probability. Targets for values without tokens go to the others in proportion.
Rows that repeat an id are taken or left together.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffscope.config import cut_lineage

REST = "(rest)"
LEAST = 0.5
Targets = dict[str, dict[str, float] | float]


def text_form(text: str = "text") -> Column:
    """The form of a text, a topic that needs no labels: table, emphatic, symbols or prose."""
    often = lambda pattern: F.regexp_count(F.col(text), F.lit(pattern)) * 50 > F.length(text)
    return (
        F.when(often(r" \| "), "table")
        .when(often("!!"), "emphatic")
        .when(often("[#$%&]{3}"), "symbols")
        .otherwise("prose")
    )


def fit_shares(
    tokens: np.ndarray, shares: list[np.ndarray], size: float = 0, rounds: int = 200, tolerance: float = 1e-9
) -> np.ndarray:
    """Scale ``tokens`` until its sums along each axis have the given shares of the total.

    With a ``size``, no cell gets more than its tokens are of a sample of that size.
    """
    most = tokens / size if size else np.full(tokens.shape, np.inf)
    fitted = tokens / max(tokens.sum(), 1)
    for _ in range(rounds):
        worst = 0.0
        for axis, share in enumerate(shares):
            sums = along(np.minimum(fitted, most), axis)
            share = np.where(sums > 0, share, 0)
            share = share / (share.sum() or 1)
            factor = np.divide(share, sums, out=np.zeros_like(sums), where=sums > 0)
            worst = max(worst, np.abs(share - sums).max())
            fitted = fitted * factor.reshape([-1 if i == axis else 1 for i in range(fitted.ndim)])
        if worst < tolerance:
            break
    return np.minimum(fitted, most)


def along(cells: np.ndarray, axis: int) -> np.ndarray:
    return cells.sum(axis=tuple(i for i in range(cells.ndim) if i != axis))


def largest_size(tokens: np.ndarray, share: np.ndarray, least: float) -> float:
    """Tokens of the largest sample in which all values but those too scarce for ``least`` tokens fill their share."""
    whole, left = 0.0, 1.0
    wanted = share > 0
    for have, want in sorted(zip(tokens[wanted], share[wanted]), key=lambda v: v[0] / v[1]):
        size = whole + left * have / want
        if size >= least:
            return size
        whole, left = whole + have, left - want
    return whole


def fillable(tokens: np.ndarray, share: np.ndarray, size: float) -> np.ndarray:
    """``share`` with each value limited to its tokens in a sample of ``size``; the others get the remainder."""
    most = tokens / size
    full = np.zeros(len(share), bool)
    while True:
        raised = share * (1 - most[full].sum()) / (share[~full].sum() or 1)
        over = ~full & (raised > most * (1 + 1e-9))
        if not over.any():
            return np.where(full, most, raised)
        full |= over


def limited_shares(tokens: dict[str, int], total: int, limit: float) -> dict[str, float]:
    """The shares of the values to bring down, from the ``tokens`` of all that hold more than ``limit`` of the total."""
    smaller, ordinary = total - sum(tokens.values()), 0
    for held in sorted(tokens.values()):
        if smaller < total / 10:
            smaller, ordinary = smaller + held, held
    large = [value for value, held in tokens.items() if held > 2 * max(ordinary, limit * total)]
    others = total - sum(tokens[value] for value in large)
    each = max(ordinary, limit * others / (1 - limit * len(large)))
    return {value: each / (others + each * len(large)) for value in large}


def sample_cells(tokens: np.ndarray, shares: list[np.ndarray], total: float | None = None) -> np.ndarray:
    """The probability of each cell in the largest sample that meets the shares, as far as scarce values can.

    ``total`` is the size of the largest sample wanted, by default all tokens.
    """
    total = tokens.sum() if total is None else total
    if not total:
        return np.ones(tokens.shape)
    sums = [along(tokens, axis) for axis in range(tokens.ndim)]
    largest = min(total, *(largest_size(s, share, LEAST * total) for s, share in zip(sums, shares)))
    first = None
    for size in largest * 0.98 ** np.arange(40):
        wanted = [fillable(s, share, size) for s, share in zip(sums, shares)]
        fitted = fit_shares(tokens, wanted, size)
        chance = np.divide(fitted * size, tokens, out=np.ones(tokens.shape), where=tokens > 0).clip(0, 1)
        if max(np.abs(along(fitted, axis) - share).max() for axis, share in enumerate(wanted)) < 5e-4:
            return chance
        first = chance if first is None else first
    # No smaller sample meets the shares either.
    return first


def with_rest(shares: list[float], tokens: np.ndarray) -> np.ndarray:
    """The shares of the named values and, last, of all others."""
    named = np.array(shares, float)
    rest = 1 - named.sum()
    if rest < 1e-9:
        rest = tokens[-1] / max(tokens.sum(), 1)
    return np.array([*named * (1 - rest) / (named.sum() or 1), rest])


def mix_sources(docs: DataFrame, targets: Targets, doc_id: str = "doc_id", text: str = "text", seed: int = 17) -> DataFrame:
    """``docs`` with the column ``mix``: a struct of tokens, probability and sampled.

    ``targets`` maps each dimension, a column of ``docs``, to the shares of its
    values; what they leave to 1 goes to all other values. Where they leave
    nothing, the others keep the share of the tokens that they have. A number
    instead of shares is the upper share of every value.
    """
    tokens = F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sums = cut_lineage(docs.groupBy(*targets).agg(F.sum(tokens).alias("tokens")))
    total = sums.agg(F.sum("tokens")).first()[0] or 0
    shares, size = {}, total
    for name, share in targets.items():
        if not isinstance(share, dict):
            by_value = sums.where(F.col(name).isNotNull()).groupBy(name).agg(F.sum("tokens").alias("tokens"))
            held = {r[0]: r[1] for r in by_value.where(F.col("tokens") > share * total).collect()}
            share = limited_shares(held, total, share)
            # Beside the large values, all others can be taken whole.
            size = min(size, (total - sum(held[v] for v in share)) / (1 - sum(share.values())))
        shares[name] = share

    values = {name: [*share, REST] for name, share in shares.items()}
    cell = F.lit(0)
    for name, known in values.items():
        place = F.coalesce(F.array_position(F.array(*map(F.lit, known[:-1])), F.col(name)), F.lit(0))
        cell = cell * len(known) + F.when(place > 0, place - 1).otherwise(len(known) - 1)

    shape = [len(known) for known in values.values()]
    totals = np.zeros(int(np.prod(shape)))
    for row in sums.groupBy(cell.alias("cell")).agg(F.sum("tokens").alias("tokens")).collect():
        totals[int(row["cell"])] = row["tokens"]
    totals = totals.reshape(shape)
    wanted = [with_rest(list(s.values()), along(totals, axis)) for axis, s in enumerate(shares.values())]
    probability = sample_cells(totals, wanted, size).ravel()

    chance = F.element_at(F.array(*map(F.lit, probability.tolist())), (cell + 1).cast("int"))
    # The upper 53 bits of the hash as a fraction of 1.
    draw = F.shiftrightunsigned(F.xxhash64(F.col(doc_id), F.lit(seed)), 11) / F.lit(float(1 << 53))
    return docs.withColumn(
        "mix", F.struct(tokens.alias("tokens"), chance.alias("probability"), (draw < chance).alias("sampled"))
    )
